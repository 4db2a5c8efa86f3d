"""Grouped statistics: describe, exact and approximate percentiles, threshold summaries.

Grouped exact percentiles use Spark's ``percentile`` aggregate, which keeps one count per
distinct value of a group and merges partial maps across the shuffle: suited to columns with a
bounded set of values (ages, hours, list prices).  Ungrouped exact percentiles of a continuous
column use distributed selection (:func:`exact_quantiles`); for grouped continuous columns use
:func:`approx_quartiles` (a mergeable quantile sketch with a stated rank error).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.relational import conditional_share

QUARTILES = (0.25, 0.5, 0.75)


def describe_columns(col: str, out_type: str | None = None) -> list[Column]:
    """Aggregates n, mean, std (sample), min, p25, p50, p75 (interpolated) and max of ``col``."""
    c = F.col(col)
    q = F.percentile(c, F.array(*[F.lit(x) for x in QUARTILES]))
    mn, mx = F.min(c), F.max(c)
    if out_type:
        mn, mx = mn.cast(out_type), mx.cast(out_type)
    return [
        F.count(c).alias("n"),
        F.avg(c).cast("double").alias("mean"),
        F.stddev_samp(c).alias("std"),
        mn.alias("min"),
        q.alias("__q"),
        mx.alias("max"),
    ]


def grouped_describe(df: DataFrame, keys: Sequence[str], col: str, out_type: str | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of ``col`` per group.

    Null keys are dropped and null values ignored inside a group (a group whose values are
    all null reports n = 0 and null statistics).
    """
    base = df
    for k in keys:
        base = base.where(F.col(k).isNotNull())
    agg = base.groupBy(*keys).agg(*describe_columns(col, out_type))
    return agg.select(
        *keys, "n", "mean", "std", "min",
        F.col("__q")[0].alias("p25"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p75"),
        "max",
    )


def approx_quartiles(df: DataFrame, keys: Sequence[str], col: str, quantiles: Sequence[float] = QUARTILES,
                     names: Sequence[str] = ("p25", "p50", "p75"), accuracy: int = 10_000,
                     out_type: str | None = None) -> DataFrame:
    """Exact count and approximate quantiles of ``col`` per group.

    ``percentile_approx`` returns values present in the data whose rank is within
    ``n / accuracy`` of the exact rank; the sketch is merged map-side, so hot groups cost the
    same as small ones.
    """
    base = df
    for k in keys:
        base = base.where(F.col(k).isNotNull())
    q = F.percentile_approx(F.col(col), list(quantiles), accuracy)
    agg = base.groupBy(*keys).agg(F.count(col).alias("n"), q.alias("__q"))
    outs = []
    for i, name in enumerate(names):
        v = F.col("__q")[i]
        outs.append((v.cast(out_type) if out_type else v).alias(name))
    return agg.select(*keys, "n", *outs)


def _finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(math.inf))


def _interval_case(intervals: list[tuple[float, float]], value: Column, make) -> Column:
    out = None
    for i, (lo, hi) in enumerate(intervals):
        cond = (value >= F.lit(lo)) & (value <= F.lit(hi))
        out = F.when(cond, make(i, lo, hi)) if out is None else out.when(cond, make(i, lo, hi))
    return out


def exact_order_statistics(df: DataFrame, col: str, ranks: Sequence[int], n: int, lo: float, hi: float,
                           buckets: int = 1000, max_collect: int = 20_000) -> dict[int, float]:
    """Values at 0-based ``ranks`` of the sorted finite values of ``col`` (``n`` values in [lo, hi]).

    Distributed selection: each round counts the candidate intervals' values in
    ``buckets`` equal-width buckets (one small aggregate), keeps the bucket holding each
    wanted rank, and repeats until an interval holds one distinct value or at most
    ``max_collect`` values, which are then fetched in order.  No task ever holds more than
    its share of the data, and only bucket counts and the final small intervals reach the
    driver.
    """
    v = F.col(col).cast("double")
    values = df.select(v.alias("__v")).where(_finite(F.col("__v")))
    found: dict[int, float] = {}
    pending = [(lo, hi, 0, n, sorted(set(ranks)))]
    while pending:  # an interval's ends fall into different buckets, so each round narrows it
        constant = [p for p in pending if p[0] == p[1]]
        for p in constant:
            for r in p[4]:
                found[r] = p[0]
        small = [p for p in pending if p[0] != p[1] and p[3] <= max_collect]
        large = [p for p in pending if p[0] != p[1] and p[3] > max_collect]
        if small:
            # Number the values inside each small interval and fetch only the wanted ranks.
            intervals = [(p[0], p[1]) for p in small]
            tagged = values.select("__v", _interval_case(intervals, F.col("__v"), lambda i, a, b: F.lit(i)).alias("__i"))
            local = tagged.where(F.col("__i").isNotNull()).withColumn(
                "__r", F.row_number().over(Window.partitionBy("__i").orderBy("__v")) - 1)
            wanted = [(i, rank - p[2], rank) for i, p in enumerate(small) for rank in p[4]]
            # One row per wanted rank, so the broadcast side is bounded by the rank count.
            targets = df.sparkSession.createDataFrame(wanted, "__i int, __r int, __rank long")
            for r in local.join(F.broadcast(targets), ["__i", "__r"]).select("__rank", "__v").collect():
                found[r["__rank"]] = r["__v"]
        pending = []
        if large:
            intervals = [(p[0], p[1]) for p in large]
            tag = _interval_case(intervals, F.col("__v"), lambda i, a, b: F.lit(i))
            bucket = _interval_case(intervals, F.col("__v"),
                                    lambda i, a, b: F.width_bucket(F.col("__v"), F.lit(a), F.lit(b), F.lit(buckets)))
            counts = (values.select(tag.alias("__i"), bucket.alias("__b"), "__v").where(F.col("__i").isNotNull())
                      .groupBy("__i", "__b").agg(F.count(F.lit(1)).alias("c"), F.min("__v").alias("mn"),
                                                 F.max("__v").alias("mx")).collect())
            per_interval: dict[int, list] = {}
            for r in counts:
                per_interval.setdefault(r["__i"], []).append((r["__b"], r["c"], r["mn"], r["mx"]))
            for i, p in enumerate(large):
                below = p[2]
                for _, c, mn, mx in sorted(per_interval.get(i, [])):
                    inside = [r for r in p[4] if below <= r < below + c]
                    if inside:
                        pending.append((mn, mx, below, c, inside))
                    below += c
    return found


def _range_columns(col: str) -> list[Column]:
    v = F.col(col).cast("double")
    finite = F.when(_finite(v), v)
    return [F.count(finite).alias("n"), F.min(finite).alias("lo"), F.max(finite).alias("hi"),
            F.count_if(v == F.lit(-math.inf)).alias("below"), F.count_if(v == F.lit(math.inf)).alias("above"),
            F.count_if(F.isnan(v)).alias("nan")]


def exact_quantiles(df: DataFrame, col: str, quantiles: Sequence[float], stats=None,
                    **kwargs) -> list[float | None]:
    """Exact quantiles with linear interpolation at position q * (n - 1) of the sorted values.

    Infinities take part in the order, and NaN comes last, as when Spark sorts.  ``stats`` may
    carry an already computed row with the columns of ``_range_columns``.
    """
    stats = stats or df.agg(*_range_columns(col)).first()
    n = stats["n"] + stats["below"] + stats["above"] + stats["nan"]
    if not n:
        return [None for _ in quantiles]
    positions = [q * (n - 1) for q in quantiles]
    wanted = set()
    for h in positions:
        wanted.update({math.floor(h), math.ceil(h)})
    first, last = stats["below"], stats["below"] + stats["n"]
    inside = [r - first for r in sorted(wanted) if first <= r < last]
    ranked = {r: -math.inf if r < first else math.inf if r < last + stats["above"] else math.nan for r in wanted}
    if inside:
        found = exact_order_statistics(df, col, inside, stats["n"], stats["lo"], stats["hi"], **kwargs)
        ranked |= {r + first: value for r, value in found.items()}
    out = []
    for h in positions:
        lower, upper = math.floor(h), math.ceil(h)
        if lower == upper or ranked[lower] == ranked[upper]:
            out.append(ranked[lower])
        else:
            out.append((upper - h) * ranked[lower] + (h - lower) * ranked[upper])
    return out


def threshold_summary(df: DataFrame, col: str, threshold: float, **kwargs) -> DataFrame:
    """One row: mean minus ``threshold``, median, 4th percentile, share above, population std.

    Moments come from one aggregate; the two percentiles from distributed selection.
    """
    v = F.col(col)
    base = df.where(v.isNotNull())
    moments = base.agg(
        (F.avg(v) - F.lit(float(threshold))).alias("mean_excess"),
        conditional_share(v > F.lit(threshold)).alias("share_above"),
        F.stddev_pop(v).alias("std"),
        *_range_columns(col),
    ).first()
    median, p04 = exact_quantiles(base, col, [0.5, 0.04], stats=moments, **kwargs)
    return df.sparkSession.createDataFrame(
        [(moments["mean_excess"], median, p04, moments["share_above"], moments["std"])],
        "mean_excess double, median double, p04 double, share_above double, std double")


def first_percentile_above(df: DataFrame, col: str, threshold: float, **kwargs) -> DataFrame:
    """The lowest whole percentile p (0..100) whose interpolated value exceeds ``threshold``.

    One aggregate gives the number of values at or below the threshold and the values on either
    side of it, which settle the percentile; only its own value is then searched.  NaN counts as
    above every threshold.
    """
    v, limit = F.col(col).cast("double"), float(threshold)
    base = df.where(v.isNotNull())
    side = base.agg(F.count_if(v <= limit).alias("below"), F.max(F.when(v <= limit, v)).alias("low"),
                    F.min(F.when(v > limit, v)).alias("high"), F.count(v).alias("values")).first()

    def exceeds(p: int) -> bool:
        place = p / 100.0 * (side["values"] - 1)
        lower, upper = math.floor(place), math.ceil(place)
        if lower < side["below"] <= upper:
            return (upper - place) * side["low"] + (place - lower) * side["high"] > limit
        return lower >= side["below"]

    first = next((p for p in range(101) if exceeds(p)), None) if side["values"] else None
    hit = (first, None if first is None else exact_quantiles(base, col, [first / 100.0], **kwargs)[0])
    return df.sparkSession.createDataFrame([hit], "percentile int, value double")

"""Operators on keyed series stored long-form as ``(series_id, pos, value)``.

``pos`` is the 0-based, gap-free position inside a series.  Neighbour access (the previous
or next position) is an equi-join on ``(series_id, pos +- 1)``: the shuffle hashes the
composite key, so one very long series spreads over every task instead of landing in one
window partition.  Ordinals and running counts along a series (run numbers) are computed
in blocks of positions: counts per block are prefix-summed over the (few) blocks of a series
and each block is ranked on its own, which bounds the rows any single task must sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES, POS, VALUE = "series_id", "pos", "value"
DEFAULT_BLOCK = 1 << 16


def series_from_rows(df: DataFrame, key: str, order_cols: list[str], value: str,
                     block: Column | None = None) -> DataFrame:
    """Number each key's rows 0, 1, ... by ``order_cols`` into ``(series_id, pos, value)``.

    ``block`` is a coarse, deterministic bucket of the order that never decreases along it
    (for example the day of a timestamp ordered first).  With it, rows are numbered inside
    each ``(key, block)`` and shifted by the count of the key's rows in earlier blocks, so a
    very long series is spread over one task per block instead of one task per key.
    Without it, each key is numbered by a single window.  ``order_cols`` should make the
    order unique.
    """
    ordered = [F.col(c).asc_nulls_last() for c in order_cols]
    if block is None:
        w = Window.partitionBy(key).orderBy(*ordered)
        return df.select(F.col(key).alias(SERIES), (F.row_number().over(w) - 1).cast("bigint").alias(POS),
                         F.col(value).alias(VALUE))
    blocked = df.withColumn("__blk", block)
    local = blocked.withColumn("__loc", F.row_number().over(Window.partitionBy(key, "__blk").orderBy(*ordered)) - 1)
    counts = blocked.groupBy(key, "__blk").agg(F.count(F.lit(1)).alias("__cnt"))
    before = Window.partitionBy(key).orderBy(F.col("__blk").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(key, "__blk", F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__off"))
    return local.join(offsets, [key, "__blk"]).select(
        F.col(key).alias(SERIES), (F.col("__off") + F.col("__loc")).cast("bigint").alias(POS),
        F.col(value).alias(VALUE))


def negate_between(df: DataFrame, lo: float, hi: float, col: str = VALUE) -> DataFrame:
    """Flip the sign of values strictly between ``lo`` and ``hi``; bounds stay unchanged."""
    v = F.col(col)
    return df.withColumn(col, F.when((v > F.lit(lo)) & (v < F.lit(hi)), -v).otherwise(v))


def _neighbour(df: DataFrame, offset: int, name: str) -> DataFrame:
    """Each position's value keyed by the position ``offset`` away (``pos - offset``)."""
    return df.select(F.col(SERIES), (F.col(POS) - F.lit(offset)).alias(POS), F.col(VALUE).alias(name))


def replace_first_max(df: DataFrame) -> DataFrame:
    """Set the first maximum (lowest pos among equal maxima) of each series to 0 and flag it."""
    first_max = df.groupBy(SERIES).agg(
        F.max(F.struct(F.col(VALUE), (-F.col(POS)).alias("neg_pos"))).alias("__m")
    ).select(SERIES, (-F.col("__m.neg_pos")).alias(POS), F.lit(True).alias("__hit"))
    joined = df.join(first_max, [SERIES, POS], "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    return joined.select(
        SERIES, POS, F.when(hit, F.lit(0).cast(df.schema[VALUE].dataType)).otherwise(F.col(VALUE)).alias(VALUE),
        hit.alias("replaced"),
    )


def max_after_zero(df: DataFrame) -> DataFrame:
    """Per series, the largest value whose previous position holds 0 (null when none)."""
    after_zero = df.where(F.col(VALUE) == 0).select(SERIES, (F.col(POS) + 1).alias(POS), F.lit(True).alias("__z"))
    marked = df.join(after_zero, [SERIES, POS], "left")
    return marked.groupBy(SERIES).agg(F.max(F.when(F.col("__z"), F.col(VALUE))).alias("max_after_zero"))


def ordinal_among(flagged: DataFrame, block_size: int = DEFAULT_BLOCK, name: str = "ordinal") -> DataFrame:
    """0-based rank by ``pos`` of each row of ``flagged`` within its series, in bounded blocks."""
    blocked = flagged.withColumn("__blk", F.floor(F.col(POS) / F.lit(block_size)))
    counts = blocked.groupBy(SERIES, "__blk").agg(F.count(F.lit(1)).alias("__cnt"))
    w_blocks = Window.partitionBy(SERIES).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(SERIES, "__blk", F.coalesce(F.sum("__cnt").over(w_blocks), F.lit(0)).alias("__off"))
    w_local = Window.partitionBy(SERIES, "__blk").orderBy(POS)
    local = blocked.withColumn("__loc", F.row_number().over(w_local) - 1)
    return (
        local.join(offsets, [SERIES, "__blk"])
        .withColumn(name, (F.col("__off") + F.col("__loc")).cast("bigint"))
        .drop("__blk", "__loc", "__off")
    )


def run_length_encode(df: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Maximal runs of equal consecutive values: (series_id, run_idx, value, start_pos, length).

    A position starts a run when its value differs from the previous position's.  A row's
    run number is the count of run starts up to it: a running count inside its block of
    positions plus the starts of the series' earlier blocks.  Rows are then grouped by run,
    with partial aggregation, so even one run spanning a whole series is summed map-side.
    """
    prev = _neighbour(df, -1, "__prev")
    flagged = df.join(prev, [SERIES, POS], "left").select(
        SERIES, POS, VALUE, F.when(F.col(VALUE).eqNullSafe(F.col("__prev")), 0).otherwise(1).alias("__start"),
        F.floor(F.col(POS) / F.lit(block_size)).alias("__blk"))
    counts = flagged.groupBy(SERIES, "__blk").agg(F.sum("__start").alias("__cnt"))
    earlier = Window.partitionBy(SERIES).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(SERIES, "__blk", F.coalesce(F.sum("__cnt").over(earlier), F.lit(0)).alias("__off"))
    upto = Window.partitionBy(SERIES, "__blk").orderBy(POS).rowsBetween(Window.unboundedPreceding, 0)
    local = flagged.withColumn("__run", F.sum("__start").over(upto))
    numbered = local.join(offsets, [SERIES, "__blk"]).withColumn(
        "run_idx", (F.col("__off") + F.col("__run") - 1).cast("bigint"))
    return numbered.groupBy(SERIES, "run_idx").agg(
        F.min(VALUE).alias(VALUE), F.min(POS).alias("start_pos"), F.count(F.lit(1)).alias("length"))


def series_value_counts(df: DataFrame) -> DataFrame:
    """How many positions hold each value, per series, in (series_id, value) order."""
    return df.groupBy(SERIES, VALUE).agg(F.count(F.lit(1)).alias("n")).orderBy(SERIES, VALUE)


def multiset_equal(a: DataFrame, b: DataFrame, key: str = SERIES, col: str = VALUE) -> DataFrame:
    """Per key: do collections ``a`` and ``b`` hold the same values with the same counts?

    Each side adds +1 / -1 per value; the key is equal when every value nets to zero.
    Keys present on only one side compare against an empty collection.
    """
    signed = a.select(key, col, F.lit(1).alias("__w")).unionByName(b.select(key, col, F.lit(-1).alias("__w")))
    net = signed.groupBy(key, col).agg(F.sum("__w").alias("__net"))
    return net.groupBy(key).agg(F.bool_and(F.col("__net") == 0).alias("equal"))

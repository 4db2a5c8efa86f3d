"""Keyed and ranked relational operators.

Per-key "keep one row" operators use ``row_number() == 1`` (or ``dense_rank() <= n``) over a
key partition: Spark plans these as a partial ``WindowGroupLimit`` before the shuffle and a
final one after it, so a hot key sends at most a few rows per map task across the network.
Global rankings are applied to aggregated rows only, or are replaced by a threshold found with
a bounded top-k, never by an unpartitioned window over raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Cols = Sequence[str]


def _order(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]


def split_null_keys(df: DataFrame, keys: Cols) -> tuple[DataFrame, DataFrame]:
    """(rows whose keys are all set, rejected rows with a null key)."""
    has_null = None
    for k in keys:
        cond = F.col(k).isNull()
        has_null = cond if has_null is None else (has_null | cond)
    return df.where(~has_null), df.where(has_null)


def top_row_per_group(df: DataFrame, keys: Cols, order_by: Sequence[Column | str],
                      rank_col: str | None = None) -> DataFrame:
    """The first whole row of each group under ``order_by``.

    ``order_by`` must end with a unique tie-breaker for a repeatable answer.  With
    ``rank_col`` the row number (always 1) is kept under that name.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(order_by))
    name = rank_col or "__rn"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) == 1)
    return out if rank_col else out.drop(name)


def latest_by_key(df: DataFrame, keys: Cols, sequence: Cols) -> DataFrame:
    """The record with the highest ``sequence`` tuple per key (the current version)."""
    return top_row_per_group(df, keys, [F.col(c).desc_nulls_last() for c in sequence])


def upsert_by_key(target: DataFrame | None, updates: DataFrame, keys: Cols, sequence: Cols,
                  columns: Cols) -> DataFrame:
    """Apply ``updates`` to ``target`` as keyed upserts.

    Within ``updates`` the record with the highest ``sequence`` wins per key and replaces every
    non-key column of the target row (nulls included); keys not in the target are inserted,
    and nothing is deleted.  Rows with a null key must be split off first
    (:func:`split_null_keys`).  Applying the same updates again changes nothing.
    """
    latest = latest_by_key(updates, keys, sequence).select(*columns)
    if target is None:
        return latest
    kept = target.select(*columns).join(latest.select(*keys), list(keys), "left_anti")
    return kept.unionByName(latest)


def top_n_with_ties(df: DataFrame, value: str, n: int, keys: Cols = (), descending: bool = True,
                    rank_col: str | None = None) -> DataFrame:
    """Rows whose ``value`` is among the ``n`` highest (or lowest) distinct values, ties kept.

    With ``keys`` the ranking is per group (``dense_rank`` with a partial group limit).
    Without keys the n-th distinct value is found with a bounded top-k over distinct values
    and used as a filter threshold, so no single task ever holds all rows.
    """
    ordered = F.col(value).desc() if descending else F.col(value).asc()
    if keys:
        w = Window.partitionBy(*keys).orderBy(ordered)
        name = rank_col or "__dr"
        out = df.withColumn(name, F.dense_rank().over(w)).where(F.col(name) <= n)
        return out if rank_col else out.drop(name)
    threshold = (
        df.select(value).where(F.col(value).isNotNull()).distinct().orderBy(ordered).limit(n)
        .agg((F.min if descending else F.max)(value))
        .scalar()
    )
    cond = F.col(value) >= threshold if descending else F.col(value) <= threshold
    return df.where(cond)


def keep_group_max(df: DataFrame, keys: Cols, value: str) -> DataFrame:
    """All rows whose ``value`` equals the maximum of their group (ties kept)."""
    maxima = df.groupBy(*keys).agg(F.max(value).alias(value))
    return df.join(maxima, [*keys, value], "left_semi")


def filter_groups(df: DataFrame, keys: Cols, group_predicate: Column) -> DataFrame:
    """Original rows of the groups whose aggregate predicate holds (a pandas ``filter``)."""
    passing = df.groupBy(*keys).agg(group_predicate.alias("__pass")).where(F.col("__pass"))
    return df.join(passing.select(*keys), list(keys), "left_semi")


def conditional_share(pred: Column) -> Column:
    """Aggregate: fraction of rows where ``pred`` holds (null on no rows)."""
    return F.try_divide(F.count_if(pred).cast("double"), F.count(F.lit(1)).cast("double"))


def value_counts(df: DataFrame, col: str, domain: DataFrame | None = None, name: str = "n") -> DataFrame:
    """Count of each non-null value; with ``domain`` (a one-column frame of labels) missing
    labels get 0."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
    if domain is None:
        return counts
    return domain.join(counts, col, "left").select(col, F.coalesce(F.col(name), F.lit(0)).alias(name))


def most_frequent(df: DataFrame, col: str, tiebreak: Column | None = None) -> DataFrame:
    """The most frequent non-null value of ``col`` and its count (one row).

    Ties go to the smallest value unless ``tiebreak`` (an ordering over ``col`` and ``n``)
    says otherwise; the top-1 is taken per task before the final merge.
    """
    counts = value_counts(df, col)
    order = [F.desc("n"), tiebreak if tiebreak is not None else F.col(col).asc()]
    return counts.orderBy(*order).limit(1)

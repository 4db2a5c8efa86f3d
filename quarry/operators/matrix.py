"""Operators on matrix rows ``(matrix_id, row_idx, values array)`` and on vector sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1024


def rows_matching_all_sets(df: DataFrame, sets: Sequence[Sequence[int]], values: str = "values") -> DataFrame:
    """Rows whose ``values`` share at least one element with every set in ``sets``."""
    lit_sets = F.array(*[F.array(*[F.lit(x).cast("bigint") for x in s]) for s in sets])
    return df.where(F.forall(lit_sets, lambda s: F.coalesce(F.arrays_overlap(F.col(values), s), F.lit(False))))


def drop_constant_rows(df: DataFrame, values: str = "values") -> DataFrame:
    """Drop rows whose values are all equal (single-value and empty rows included)."""
    return df.where(F.size(F.array_distinct(F.col(values))) > 1)


def unique_rows(df: DataFrame, values: str = "values") -> DataFrame:
    """Distinct value arrays in lexicographic order (a prefix sorts before its extensions)."""
    return df.select(values).distinct().orderBy(values)


def diagonal_product(df: DataFrame, key: str = "matrix_id", row_idx: str = "row_idx", values: str = "values",
                     block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Exact integer product of the non-zero diagonal entries of each matrix (1 when none).

    Row ``r`` contributes ``values[r]`` when it has that many elements.  Factors are folded
    as bigint in two levels (per block of rows, then per matrix) so no group collects more
    than ``block_size`` factors.
    """
    diag = F.get(F.col(values), F.col(row_idx).cast("int"))
    factors = df.select(key, F.floor(F.col(row_idx) / F.lit(block_size)).alias("__blk"), F.when(diag != 0, diag.cast("bigint")).alias("__d"))

    def fold(col: str):
        return F.aggregate(F.collect_list(col), F.lit(1).cast("bigint"), lambda acc, x: acc * x)

    # Null factors are not collected, and a group without factors folds to 1.
    per_block = factors.groupBy(key, "__blk").agg(fold("__d").alias("__p"))
    return per_block.groupBy(key).agg(fold("__p").alias("product"))


def cartesian_product(*lists: DataFrame) -> DataFrame:
    """Every combination of one row from each frame, duplicates kept.

    The output has the product of the input sizes by definition.  Spark broadcasts a frame
    only when its size is below the broadcast threshold.
    """
    out = lists[0]
    for other in lists[1:]:
        out = out.crossJoin(other)
    return out


def euclidean_distance(a: str, b: str):
    """Distance between two double arrays; null when either is null, holds a null, or lengths differ."""
    ca, cb = F.col(a), F.col(b)
    valid = (
        ca.isNotNull() & cb.isNotNull() & (F.size(ca) == F.size(cb))
        & ~F.exists(ca, lambda x: x.isNull()) & ~F.exists(cb, lambda x: x.isNull())
    )
    squares = F.zip_with(ca, cb, lambda x, y: (x - y) * (x - y))
    return F.when(valid, F.sqrt(F.aggregate(squares, F.lit(0.0).cast("double"), lambda acc, x: acc + x)))


def pairwise_distances(x: DataFrame, y: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """Euclidean distance for every (x, y) pair: ``(x_id, y_id, distance)``.

    The output is |x| * |y| rows by definition.
    """
    xs = x.select(F.col(id_col).alias("x_id"), F.col(vec_col).cast("array<double>").alias("__xv"))
    ys = y.select(F.col(id_col).alias("y_id"), F.col(vec_col).cast("array<double>").alias("__yv"))
    return xs.crossJoin(ys).select("x_id", "y_id", euclidean_distance("__xv", "__yv").alias("distance"))

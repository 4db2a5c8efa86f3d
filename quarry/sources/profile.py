"""Profiles of headed CSV files whose schema is not yet known."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.files import MISSING_TOKENS

# Types from the narrowest on, each with the form its values are written in; other values are text.
FORMS = {
    "bigint": r"\A-?[0-9]+\z",
    "double": r"\A-?[0-9]+(\.[0-9]+)?\z",
    "timestamp": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z",
}


def _fits(value: Column, kind: str) -> Column:
    """Whether a text is written as ``kind`` and, where the type is limited, is one of its values."""
    written = value.rlike(FORMS[kind])
    return written if kind == "double" else written & value.try_cast(kind).isNotNull()


def read_csv_undeclared(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV files as text columns named by their header; quoted line breaks stay in their field.

    Folder names such as ``day=1`` add no columns.
    """
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("recursiveFileLookup", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def profile_fields(rows: DataFrame, missing: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """One row per text column: type, lines with and without a value, distinct values, and the top value.

    The type is the first of bigint, double, timestamp and string that fits every present value.
    The top value is the most frequent one; ties go to the first in byte order.  All columns are
    counted together: equal values of a column meet once, already counted by each task, so
    neither a frequent value nor a column of long texts gathers in one place.
    """
    names = rows.columns
    pairs = F.array(*(F.struct(F.lit(i).alias("place"), F.col(f"`{name}`").alias("value")) for i, name in enumerate(names)))
    present = F.when(~F.col("value").isin(list(missing)), F.col("value"))
    values = rows.select(F.inline(pairs)).groupBy("place", present.alias("value")).agg(F.count("*").alias("lines"))
    filled = F.col("value").isNotNull()
    profile = values.groupBy("place").agg(
        F.sum(F.when(filled, F.col("lines"))).alias("filled"), F.sum(F.when(~filled, F.col("lines"))).alias("missing"),
        F.count("value").alias("distinct_values"), F.max(F.when(filled, F.col("lines"))).alias("top_count"),
        *(F.bool_and(F.when(filled, _fits(F.col("value"), kind))).alias(f"all_{kind}") for kind in FORMS))
    # Only values as frequent as their column's top one are compared as text.
    top = (values.where(filled).join(profile.select("place", F.col("top_count").alias("lines")), ["place", "lines"])
           .groupBy("place").agg(F.min("value").alias("top_value")))
    kind = F.coalesce(*(F.when(F.col(f"all_{kind}"), F.lit(kind)) for kind in FORMS), F.lit("string"))
    fields = rows.sparkSession.createDataFrame(list(enumerate(names)), "place int, field string")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return fields.join(profile, "place", "left").join(top, "place", "left").select(
        "field", kind.alias("type"), count("filled"), count("missing"), count("distinct_values"), "top_value", count("top_count"))


def profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """:func:`profile_fields` of the CSV files under ``path``, before a schema is declared for them."""
    return profile_fields(read_csv_undeclared(spark, path))

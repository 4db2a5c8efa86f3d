"""File readers: typed CSV with quarantine, all-text CSV, JSON record arrays, number lines,
and partition-pruned Parquet.

Every reader takes a declared schema: inference costs a pass over the data and can change
its answer when the data changes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import null_tokens

MISSING_TOKENS = ("NULL", "null", "")


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
                   rename_hyphens: bool = True, multi_line: bool = False) -> tuple[DataFrame, DataFrame]:
    """Read headed CSV with a declared schema; return (well-formed rows, rejected lines).

    Fields are parsed as text and converted to the declared types; a line with a field
    that does not convert is set aside with the names of the failing fields instead of
    failing the job or silently becoming nulls.  So is a line with too few or too many fields
    (``failed_fields`` is then empty).  The header line is never a data row.  Set ``multi_line``
    when quoted fields hold line breaks; each file is then read by one task.
    """
    names = [f.name for f in schema.fields]
    text = read_csv_text(spark, path, names, header=header, tokens=None, multi_line=multi_line, malformed="__line").select(
        *[F.when(F.col(f"`{n}`") != "", F.col(f"`{n}`")).alias(n) for n in names], "__line")
    typed = {f.name: (F.col(f"`{f.name}`") if isinstance(f.dataType, T.StringType)
                      else F.col(f"`{f.name}`").try_cast(f.dataType)) for f in schema.fields}
    failed = F.filter(
        F.array(*[F.when(F.col(f"`{n}`").isNotNull() & e.isNull(), F.lit(n)) for n, e in typed.items()]),
        lambda x: x.isNotNull(),
    )
    checked = text.select(*[F.col(f"`{n}`").alias(f"__raw_{i}") for i, n in enumerate(names)],
                          *[e.alias(f"__typed_{i}") for i, e in enumerate(typed.values())],
                          failed.alias("__failed"), "__line")
    out_names = [n.replace("-", "_") for n in names] if rename_hyphens else names
    well_formed = (F.size("__failed") == 0) & F.col("__line").isNull()
    good = checked.where(well_formed).select(
        *[F.col(f"__typed_{i}").alias(o) for i, o in enumerate(out_names)])
    fields = F.concat_ws(",", *[F.coalesce(F.col(f"__raw_{i}"), F.lit("")) for i in range(len(names))])
    bad = checked.where(~well_formed).select(
        F.when(F.col("__line").isNull(), F.col("__failed")).otherwise(F.array().cast("array<string>")).alias("failed_fields"),
        F.coalesce("__line", fields).alias("line"))
    return good, bad


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",", header: bool = True) -> DataFrame:
    """Read CSV letting Spark infer column types (one extra pass over the data).

    For exploration only: a declared schema (:func:`read_csv_typed`) is cheaper and its
    types cannot drift when the data changes.
    """
    return spark.read.option("sep", sep).option("header", header).option("inferSchema", True).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: Iterable[str], header: bool = True,
                  tokens: Iterable[str] | None = MISSING_TOKENS, multi_line: bool = True,
                  malformed: str | None = None) -> DataFrame:
    """Read CSV as text columns, keeping quoted fields whole (commas, doubled quotes, line
    breaks) and values byte for byte; fields equal to one of ``tokens`` become null.
    ``malformed`` names an extra column for the whole line when its number of fields is wrong."""
    names = list(columns)
    columns = [*names, malformed] if malformed else names
    reader = spark.read.schema(T.StructType([T.StructField(n, T.StringType(), True) for n in columns]))
    if malformed:
        # Fields are counted only while every column is parsed.
        reader = reader.option("columnNameOfCorruptRecord", malformed).option("columnPruning", False)
    df = (
        reader
        .option("header", header)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    if tokens is None:
        return df
    tok = list(tokens)
    return df.select(*[null_tokens(n, tok).alias(n) for n in names])


def read_json_records(spark: SparkSession, paths: str | list[str], schema: T.StructType,
                      multi_line: bool = True) -> DataFrame:
    """Read files that each hold one JSON array of flat records, binding values by name.

    ``multi_line`` reads each file whole (one task per file); turn it off for JSON Lines,
    which split across tasks.
    """
    return spark.read.schema(schema).option("multiLine", multi_line).json(paths)


def read_json_array_files(spark: SparkSession, path: str, record_schema: T.StructType,
                          after_batch: int = 0) -> DataFrame:
    """Read files that each hold one JSON array of records, keeping the load order.

    Adds ``batch_no`` (rank of the file by path, above ``after_batch``) and ``pos`` (0-based position in
    its array), so records can be replayed in file order.  Each file is parsed whole by one
    task; many files spread over many tasks.
    """
    files = spark.read.option("wholetext", True).text(path).select(
        "value", F.col("_metadata.file_path").alias("__file"))
    order = files.select("__file").distinct().withColumn(
        "batch_no", (F.dense_rank().over(Window.orderBy("__file")) + after_batch).cast("int"))
    records = files.select("__file", F.posexplode(F.from_json("value", T.ArrayType(record_schema))).alias("pos", "r"))
    # One row per input file, so broadcasting the file order is bounded by the file count.
    return records.join(F.broadcast(order), "__file").select(
        "batch_no", F.col("pos").cast("bigint").alias("pos"), "r.*")


def read_number_lines(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Lines of ``id, n1, n2, ...`` with stray spaces into ``(line_id, pos, value double)``.

    The first field of a line is its id; ``pos`` counts the numbers after it from 0.
    """
    lines = spark.read.text(path)
    parts = F.split(F.trim(F.col("value")), rf"\s*\Q{sep}\E\s*")
    exploded = lines.select(parts.alias("__p")).select(
        F.trim(F.col("__p")[0]).cast("bigint").alias("line_id"), F.posexplode("__p").alias("__i", "__v")
    )
    return exploded.where(F.col("__i") > 0).select(
        "line_id", (F.col("__i") - 1).cast("bigint").alias("pos"), F.trim("__v").cast("double").alias("value")
    )


def read_partition(spark: SparkSession, path: str, schema: T.StructType, column: str, value) -> DataFrame:
    """Read a Parquet dataset partitioned by ``column`` and keep one partition.

    The equality on the partition column becomes a partition filter, so other partitions'
    files are never listed for reading.
    """
    return spark.read.schema(schema).parquet(path).where(F.col(column) == F.lit(value))


def normalize_csv(spark: SparkSession, source: str, target: str, columns: Iterable[str]) -> DataFrame:
    """Parse headed CSV and rewrite it to a separate folder with one quoting style (every
    field quoted, inner quotes doubled) and no added index column.  No type inference and
    no trimming: every field is rewritten as the text it had.  Returns the rewritten rows."""
    names = list(columns)
    rows = read_csv_text(spark, source, names, tokens=None)
    (rows.write.mode("overwrite").option("header", True).option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(target))
    return read_csv_text(spark, target, names, tokens=None)

"""Incremental landing -> raw -> stage -> master layers over Parquet tables.

* :func:`load_landed` reads the landing folder as a stream of new CSV files (declared
  all-text schema) and appends their rows to the raw table.
* :func:`promote` appends the rows added to one table since its last run to the next
  table, unchanged, looking the column list up from the source table.

Each layer is a file sink with exactly one writer and its own checkpoint; a file sink's
commit log makes a downstream stream read each committed file exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.columns import null_tokens
from quarry.sources.files import MISSING_TOKENS


def _run(stream_writer, path: str) -> None:
    query = stream_writer.trigger(availableNow=True).start(path)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _text_schema(fields: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType(), True) for f in fields])


def landed_rows(spark: SparkSession, landing: str, fields: Sequence[str], tokens=MISSING_TOKENS,
                files_per_trigger: int | None = None) -> DataFrame:
    """Stream of data lines of newly landed headed CSV files, text fields, tokens nulled."""
    reader = (spark.readStream.schema(_text_schema(fields)).option("header", True).option("escape", '"')
              .option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    rows = reader.csv(landing)
    return rows.select(*[null_tokens(f, list(tokens)).alias(f) if tokens else F.col(f) for f in fields])


def load_landed(spark: SparkSession, landing: str, raw: str, checkpoint: str, fields: Sequence[str],
                files_per_trigger: int | None = None) -> None:
    """Append the lines of files landed since the last run to the raw table."""
    rows = landed_rows(spark, landing, fields, files_per_trigger=files_per_trigger)
    _run(rows.writeStream.format("parquet").option("checkpointLocation", checkpoint), raw)


def appended_rows(spark: SparkSession, table: str, files_per_trigger: int | None = None,
                  schema: T.StructType | None = None) -> DataFrame:
    """Stream of the rows appended to a Parquet table since the consuming query's checkpoint.

    The column list is looked up from the table itself, which needs a first row, unless ``schema`` is given.  When the table is a streaming
    sink, only files its commit log lists are read, so a half-written batch never leaks.
    """
    schema = schema or spark.read.parquet(table).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(table).select(*schema.fieldNames())


def start_promote(spark: SparkSession, source: str, target: str, checkpoint: str,
                  files_per_trigger: int | None = None, schema: T.StructType | None = None) -> StreamingQuery:
    """Start appending the rows added to ``source`` since the last run to ``target``.

    Returns the running query.
    """
    rows = appended_rows(spark, source, files_per_trigger, schema)
    return (rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(target))


def promote(spark: SparkSession, source: str, target: str, checkpoint: str,
            files_per_trigger: int | None = None, schema: T.StructType | None = None) -> None:
    """Append the rows added to ``source`` since the last run to ``target``, unchanged."""
    query = start_promote(spark, source, target, checkpoint, files_per_trigger, schema)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class LayerPaths:
    """Folder layout of one landing -> raw -> stage -> master job under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def table(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def checkpoint(self, layer: str) -> str:
        return f"{self.root}/_checkpoints/{layer}"


def run_layers(spark: SparkSession, landing: str, root: str, fields: Sequence[str]) -> DataFrame:
    """One scheduled run: load new landed files into raw, then promote raw to stage and
    stage to master.  Returns the master table, empty until a first file has landed."""
    paths, schema = LayerPaths(root), _text_schema(fields)
    load_landed(spark, landing, paths.table("raw"), paths.checkpoint("raw"), fields)
    promote(spark, paths.table("raw"), paths.table("stage"), paths.checkpoint("stage"), schema=schema)
    promote(spark, paths.table("stage"), paths.table("master"), paths.checkpoint("master"), schema=schema)
    return spark.read.schema(schema).parquet(paths.table("master"))

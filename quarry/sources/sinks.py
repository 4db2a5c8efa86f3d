"""Writers: CSV, JSON records with explicit nulls, XML, Parquet quarantine and snapshots.

Snapshots are versioned folders plus an append-only manifest: a version is written in full
to a new folder and only then recorded in the manifest, so readers never see a partial
snapshot and the folder being read is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Overwrite a headed CSV folder (quotes inside fields are doubled)."""
    (df.write.mode("overwrite").option("header", header).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_json_records(df: DataFrame, path: str) -> None:
    """Overwrite a folder of JSON Lines records keyed by column name, nulls written out."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_xml(df: DataFrame, path: str, root_tag: str = "rows", row_tag: str = "row") -> None:
    """Overwrite a folder of XML documents, one element per row."""
    df.write.mode("overwrite").format("xml").option("rootTag", root_tag).option("rowTag", row_tag).option(
        "nullValue", "").save(path)


def write_quarantine(df: DataFrame, path: str) -> int:
    """Append rejected rows to a quarantine table and return how many were written."""
    written = Observation()
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return written.get["rows"]


def _manifest(store: str) -> str:
    return f"{store.rstrip('/')}/_manifest"


MANIFEST_SCHEMA = "version long, path string, tag long"


def _latest_entry(spark: SparkSession, store: str):
    try:
        rows = (spark.read.schema(MANIFEST_SCHEMA).parquet(_manifest(store))
                .orderBy(F.desc("version")).limit(1).collect())
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return rows[0] if rows else None


def read_snapshot(spark: SparkSession, store: str) -> DataFrame | None:
    """The latest published snapshot of ``store``, or None before the first publish."""
    latest = _latest_entry(spark, store)
    return spark.read.parquet(latest["path"]) if latest else None


def snapshot_tag(spark: SparkSession, store: str) -> int | None:
    """The tag (for example the last stream batch applied) of the latest published version."""
    latest = _latest_entry(spark, store)
    return latest["tag"] if latest else None


def publish_snapshot(df: DataFrame, store: str, tag: int | None = None) -> str:
    """Write ``df`` as the next version of ``store`` and publish it once the write succeeded.

    ``tag`` is recorded with the version; streaming jobs store the micro-batch id there so
    a batch replayed after a failure can tell that it was already applied.
    """
    spark = df.sparkSession
    latest = _latest_entry(spark, store)
    version = (latest["version"] + 1) if latest else 1
    path = f"{store.rstrip('/')}/v{version:08d}"
    df.write.mode("overwrite").parquet(path)
    spark.createDataFrame([(version, path, tag)], MANIFEST_SCHEMA).coalesce(1).write.mode(
        "append").parquet(_manifest(store))
    return path

"""Keyed upserts into published snapshots, in batch or fed by a stream of load records.

Per key the record with the highest sequence seen so far wins, whatever order records
arrive in: the snapshot keeps each key's sequence, and a merge keeps the latest of the
snapshot's record and the new ones.  Replaying records therefore changes nothing, whether a
stream repeats a batch after a failure or starts over with a new checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.relational import latest_by_key, split_null_keys
from quarry.sources.sinks import publish_snapshot, read_snapshot, write_quarantine


def merge_records(spark: SparkSession, records: DataFrame, store: str, keys: Sequence[str],
                  sequence: Sequence[str], columns: Sequence[str], quarantine: str | None = None) -> None:
    """Upsert ``records`` into the snapshot at ``store`` and publish the next version.

    ``columns`` are the snapshot's columns (keys and sequence included).  Records with a
    null key are rejected, and appended to ``quarantine`` when given.
    """
    valid, rejected = split_null_keys(records, keys)
    if quarantine:
        write_quarantine(rejected, quarantine)
    current = read_snapshot(spark, store)
    candidates = valid.select(*columns)
    if current is not None:
        candidates = current.select(*columns).unionByName(candidates)
    publish_snapshot(latest_by_key(candidates, keys, sequence), store)


CHANGES = ("inserted", "updated", "unchanged")


def upsert_counted(spark: SparkSession, records: DataFrame, store: str, key: str) -> dict[str, int]:
    """Upsert ``records``, one per ``key``, into the snapshot at ``store`` and count what changed.

    A record overwrites every other field of its key, nulls included.  Returns ``inserted`` (keys
    that are new), ``updated`` (known keys whose fields differ now), ``unchanged`` (the other
    records) and ``stored`` (all keys).  The snapshot's column ``change`` holds what the latest
    call did to each row, null if it had no record for it.
    """
    fields = [name for name in records.columns if name != key]
    before = read_snapshot(spark, store)
    before = spark.createDataFrame([], records.schema) if before is None else before
    old, new = F.col("old"), F.col("new")
    merged = before.select(key, F.struct(*fields).alias("old")).join(records.select(key, F.struct(*fields).alias("new")), key, "full")
    change = F.when(old.isNull(), CHANGES[0]).when(new.isNotNull(), F.when(old.eqNullSafe(new), CHANGES[2]).otherwise(CHANGES[1]))
    publish_snapshot(merged.select(key, F.coalesce(new, old).alias("fields"), change.alias("change")).select(key, "fields.*", "change"), store)
    counts = {row.change: row["count"] for row in read_snapshot(spark, store).groupBy("change").count().collect()}
    return {name: counts.get(name, 0) for name in CHANGES} | {"stored": sum(counts.values())}


def stream_upserts(spark: SparkSession, source: str, schema: T.StructType, store: str, checkpoint: str,
                   keys: Sequence[str], sequence: Sequence[str], files_per_trigger: int | None = None,
                   quarantine: str | None = None) -> DataFrame:
    """Consume the Parquet files landed in ``source`` since the last run into ``store``.

    Records with a null key are rejected, and appended to ``quarantine`` when given.
    Returns the published snapshot after the run (all columns, sequence included).
    """
    columns = schema.fieldNames()

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_records(spark, batch, store, keys, sequence, columns, quarantine)

    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    query = (reader.parquet(source).writeStream.foreachBatch(merge)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_snapshot(spark, store)

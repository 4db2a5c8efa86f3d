"""Running totals over a stream, published as a result table after every trigger.

The totals are a streaming aggregation: Spark keeps them in the query's state, beside its
progress in the checkpoint folder, so a restart neither loses nor repeats a row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from quarry.sources.sinks import publish_snapshot, read_snapshot


def running_totals(spark: SparkSession, rows: DataFrame, keys: Sequence[str], totals: Mapping[str, Column],
                   checkpoint: str, store: str) -> DataFrame:
    """Keep the aggregates ``totals`` per key over everything the streaming ``rows`` has delivered.

    Every trigger publishes all totals as the next version of ``store``.  A new checkpoint reads
    its source from the start and counts from zero.  Returns the latest published totals, or an
    empty table before the first row.
    """
    summed = rows.groupBy(*keys).agg(*[total.alias(name) for name, total in totals.items()])

    def publish(current: DataFrame, batch_id: int) -> None:
        publish_snapshot(current, store, tag=batch_id)

    query = (summed.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    published = read_snapshot(spark, store)
    return spark.createDataFrame([], summed.schema) if published is None else published

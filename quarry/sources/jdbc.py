"""Load every base table of one database schema into Spark and keep a Parquet copy.

Table names come from the database's own catalog (``information_schema.tables`` by
default; pass ``catalog_query`` for databases with another catalog).  Large tables are read
in parallel ranges of an integral key column, so no single connection streams a whole
table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def list_tables(spark: SparkSession, url: str, schema: str, properties: Mapping[str, str],
                catalog_query: str | None = None) -> list[str]:
    """Base-table names of ``schema`` as the catalog lists them (names only reach the driver)."""
    query = catalog_query or (
        "(SELECT table_name FROM information_schema.tables "
        f"WHERE table_schema = '{schema}' AND table_type = 'BASE TABLE') catalog_tables")
    return [r[0] for r in spark.read.jdbc(url, query, properties=dict(properties)).collect()]


def read_table_ranges(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
                      key: str | None = None, num_partitions: int = 8) -> DataFrame:
    """Read one table; with an integral ``key`` (default: the first integral column) the
    read is split into ``num_partitions`` key ranges between the key's min and max."""
    props = dict(properties)
    whole = spark.read.jdbc(url, table, properties=props)
    if key is None:
        key = next((f.name for f in whole.schema.fields if isinstance(f.dataType, INTEGRAL)), None)
    if key is None or num_partitions <= 1:
        return whole
    bounds = spark.read.jdbc(url, f"(SELECT min({key}) AS lo, max({key}) AS hi FROM {table}) key_bounds",
                             properties=props).first()
    if bounds is None or bounds[0] is None:
        return whole
    return spark.read.jdbc(url, table, column=key, lowerBound=int(bounds[0]), upperBound=int(bounds[1]) + 1,
                           numPartitions=num_partitions, properties=props)


def schema_frames(spark: SparkSession, url: str, schema: str, properties: Mapping[str, str],
                  keys: Mapping[str, str] | None = None, num_partitions: int = 8,
                  catalog_query: str | None = None) -> dict[str, DataFrame]:
    """One lazily read DataFrame per base table of ``schema``, keyed by lower-case name."""
    frames = {}
    for name in list_tables(spark, url, schema, properties, catalog_query):
        qualified = f"{schema}.{name}" if schema else name
        frames[name.lower()] = read_table_ranges(spark, url, qualified, properties, (keys or {}).get(name.lower()),
                                                 num_partitions)
    return frames


def load_schema(spark: SparkSession, url: str, schema: str, properties: Mapping[str, str], out: str,
                keys: Mapping[str, str] | None = None, num_partitions: int = 8,
                catalog_query: str | None = None) -> DataFrame:
    """Copy every base table of ``schema`` to ``out/<table>`` as Parquet.

    Returns ``(table_name, row_count)`` per table, counted from the written copy.
    Column types are kept as the driver reports them (decimals stay decimal).
    """
    rows = []
    for name, df in schema_frames(spark, url, schema, properties, keys, num_partitions, catalog_query).items():
        path = f"{out.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")

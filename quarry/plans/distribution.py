"""Distribution of one numeric column against a threshold.

Percentiles are exact with linear interpolation (the value at 0-based fractional position
``q * (n - 1)`` of the sorted values), found by distributed selection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.stats import first_percentile_above, threshold_summary
from quarry.tables import read_table

DEFAULT_THRESHOLD = 60.0


def distribution_vs_threshold(spark: SparkSession, root: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Mean excess, median, 4th percentile, share above and population std of events.value."""
    return threshold_summary(read_table(spark, root, "events").select("value"), "value", threshold)


def first_percentile_above_threshold(spark: SparkSession, root: str,
                                     threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The lowest whole percentile of events.value whose value exceeds the threshold."""
    return first_percentile_above(read_table(spark, root, "events").select("value"), "value", threshold)


DISTRIBUTION_VS_THRESHOLD_SQL = """
SELECT avg(value) - 60 AS mean_excess, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.04) AS p04,
       CAST(count(*) FILTER (WHERE value > 60) AS DOUBLE) / NULLIF(count(*), 0) AS share_above,
       stddev_pop(value) AS std
FROM events WHERE value IS NOT NULL
"""
FIRST_PERCENTILE_ABOVE_SQL = """
WITH q AS (
  SELECT quantile_cont(value, [""" + ", ".join(str(p / 100) for p in range(101)) + """]) AS qs
  FROM events WHERE value IS NOT NULL
), e AS (SELECT CAST(i - 1 AS INTEGER) AS p, qs[i] AS v FROM q, range(1, 102) t(i))
SELECT min(p) AS percentile, arg_min(v, p) AS value FROM e WHERE v > 60
"""

REPORT_SQL = {
    "distribution_vs_threshold": DISTRIBUTION_VS_THRESHOLD_SQL,
    "first_percentile_above_threshold": FIRST_PERCENTILE_ABOVE_SQL,
}

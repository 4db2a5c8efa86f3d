"""quarry: DataFrame operators, report queries and incremental jobs on Spark.

Subpackages:

* ``functions`` - Column expressions (recoding, bins, whole-unit time spans, token nulls).
* ``operators`` - DataFrame -> DataFrame building blocks (upserts, ranking, statistics,
  series and matrix operators).
* ``sources``   - readers and writers (typed CSV with quarantine, JSON arrays, partitioned
  Parquet, JDBC catalogs, snapshot publishing, CSV/JSON/XML export).
* ``streaming`` - Structured Streaming jobs (layer promotion, streamed upserts, running totals).
* ``plans``     - the named reports of each domain, built from the pieces above.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]

"""Named reports, one module per domain.

Each report is a pure function of its input DataFrames plus a runner ``name(spark, root)``
that reads the tables it needs from a data folder (one ``<table>.parquet`` per table).
Beside each report sits the DuckDB SQL of the same result, used by the test-suite as an
independent statement of what the report returns.
"""

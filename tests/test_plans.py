"""Physical-plan checks: hot keys are reduced before shuffles, filters and column pruning
reach the scans, and per-key limits run before the exchange."""

import datetime as dt

from pyspark.sql import functions as F

from quarry.operators import series as S
from quarry.operators.relational import latest_by_key, top_n_with_ties
from quarry.plans import store
from tests.oracle import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _skewed_rentals(spark, n=30_000):
    # Made-up rentals: customer 1 holds a third of them, the rest spread over 500 customers.
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, base + dt.timedelta(hours=i), i % 97, 1 if i % 3 == 0 else 2 + i % 500,
             base + dt.timedelta(hours=i, minutes=90)) for i in range(n)]
    return spark.createDataFrame(rows, "rental_id long, rental_date timestamp, inventory_id long, "
                                       "customer_id long, return_date timestamp")


def test_hot_customer_collapses_before_the_renter_join(spark):
    rental = _skewed_rentals(spark)
    renter = spark.createDataFrame([(c, f"city{c % 7}") for c in range(1, 502)], "customer_id long, city string")
    result = store.hours_by_city(rental, renter)
    plan = _plan(result)
    assert "partial_count" in plan and "partial_sum" in plan
    got = {r.city: (r.rentals, r.total_hours) for r in result.collect()}
    assert sum(v[0] for v in got.values()) == 30_000
    assert all(v[1] == v[0] for v in got.values())


def test_latest_record_limits_each_key_before_the_exchange(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(1000)], "k long, seq long")
    plan = _plan(latest_by_key(df, ["k"], ["seq"]))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    grouped = top_n_with_ties(df, "seq", 2, keys=["k"])
    assert "WindowGroupLimit" in _plan(grouped)


def test_blocked_numbering_never_partitions_raw_rows_by_key_alone(spark):
    df = spark.createDataFrame([(0 if i % 2 else i % 5, float(i), i) for i in range(2000)], "k long, t double, id long")
    numbered = S.series_from_rows(df, "k", ["t", "id"], "id", block=F.floor(F.col("t") / 100))
    plan = _plan(numbered)
    assert "hashpartitioning(k#" in plan
    windows = [line for line in plan.splitlines() if "Window [row_number()" in line]
    assert windows and all("__blk" in line for line in windows)


def test_report_scans_read_only_needed_columns_with_pushed_filters(spark):
    root = data_dir("sf0.001")
    plan = _plan(store.unreturned(*[store.read_tables(spark, root, t)[t]
                                    for t in ("rental", "inventory", "film", "renter")]))
    assert "PushedFilters: [IsNull(return_date)]" in plan
    # Columns no output needs are pruned from every scan.
    assert "staff_id" not in plan and "last_update" not in plan and "description" not in plan

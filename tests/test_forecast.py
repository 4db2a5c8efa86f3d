"""Demand forecasts: at most a tenth worse than the better plain one, made from earlier months only, for every month."""

import datetime as dt

import pytest

from quarry.plans.forecast import demand_forecast, film_demand_forecast, monthly_rentals
from quarry.tables import read_tables
from tests.oracle import data_dir, duck

ACTUAL = """
WITH rented AS (
  SELECT name AS category, CAST(date_trunc('month', rental_date) AS DATE) AS month
  FROM rental JOIN inventory USING (inventory_id) JOIN (SELECT DISTINCT film_id, name FROM film_category JOIN category USING (category_id)) USING (film_id)
), months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(rental_date)), max(rental_date), INTERVAL 1 MONTH)) AS DATE) AS month FROM rental)
SELECT category, m.month, (SELECT count(*) FROM rented r WHERE r.category = c.category AND r.month = m.month)
FROM (SELECT DISTINCT category FROM rented) c, months m ORDER BY 1, 2
"""


def errors(series, forecasts):
    """Absolute errors of the given forecasts, of repeating the last month, and of the mean of all earlier months."""
    own = last = mean = 0
    for category, months in series.items():
        numbers = [n for _, n in months]
        for i in range(1, len(months)):
            own += abs(numbers[i] - forecasts[category, months[i][0]])
            last += abs(numbers[i] - numbers[i - 1])
            mean += abs(numbers[i] - sum(numbers[:i]) / i)
    return own, last, mean


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_counts_every_month_and_keeps_up_with_plain_forecasts(spark, size):
    series = {}
    for category, month, n in duck(data_dir(size)).execute(ACTUAL).fetchall():
        series.setdefault(category, []).append((month, n))
    got = film_demand_forecast(spark, data_dir(size)).collect()
    after = {(r.category, r.month) for r in got if r.rentals is None}
    assert len(after) == len(series) and len({month for _, month in after}) == 1
    assert {(r.category, r.month): r.rentals for r in got if r.rentals is not None} == {
        (category, month): n for category, months in series.items() for month, n in months[1:]}
    assert all(r.forecast >= 0 for r in got)
    own, last, mean = errors(series, {(r.category, r.month): r.forecast for r in got})
    assert own <= 1.1 * min(last, mean)


@pytest.mark.parametrize("number", [lambda i: 100 + 40 * i, lambda i: 900 if i > 20 else 100, lambda i: 100 + 50 * (i % 2)],
                         ids=["growth", "step", "alternating"])
def test_follows_made_up_demand(spark, number):
    months = [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(37)]
    series = {"A": [(month, number(i)) for i, month in enumerate(months[:-1])], "B": [(month, 50) for month in months[:-1]]}
    rows = [(category, *row) for category, numbers in series.items() for row in [*numbers, (months[-1], None)]]
    schema = "category string, month date, rentals long"
    got = {(r.category, r.month): r.forecast for r in demand_forecast(spark.createDataFrame(rows, schema)).collect()}
    own, last, mean = errors(series, got)
    assert own <= 1.1 * min(last, mean)
    # Without the later months, the earlier forecasts are the same.
    early = {(r.category, r.month): r.forecast for r in demand_forecast(spark.createDataFrame([row for row in rows if row[1] <= months[15]], schema)).collect()}
    assert early == {key: forecast for key, forecast in got.items() if key[1] <= months[15]}


def test_no_rentals_give_no_forecast(spark):
    tables = read_tables(spark, data_dir("sf0.001"), "rental", "inventory", "film_category", "category")
    assert demand_forecast(monthly_rentals(**tables | {"rental": tables["rental"].limit(0)})).count() == 0

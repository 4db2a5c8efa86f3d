"""Rentals expected next month per film category, with the forecasts that past months would have got."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import utc_month_start
from quarry.plans.store import film_category_names
from quarry.tables import read_tables

# Months that a forecast can look back; the last one stands for all months.
SPANS = (1, 3, 6, 12, 100_000)
# The way of forecasting that did best over this many months makes the next forecast.
JUDGED_MONTHS = 12


def monthly_rentals(rental: DataFrame, inventory: DataFrame, film_category: DataFrame, category: DataFrame) -> DataFrame:
    """``category``, ``month`` and ``rentals``, for every month of the table and the one after it (null).

    Rentals are counted per copy and month first, so popular films cost the joins one row a month.
    """
    dated = rental.where("rental_date is not null").select("inventory_id", utc_month_start("rental_date").alias("month"))
    per_copy = dated.groupBy("inventory_id", "month").agg(F.count("*").alias("rentals"))
    counts = (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id").groupBy("film_id", "month").agg(F.sum("rentals").alias("rentals"))
              .join(film_category_names(film_category, category).where("category is not null"), "film_id")
              .groupBy("category", "month").agg(F.sum("rentals").alias("rentals")))
    first, last = (F.lit(month).cast("date") for month in dated.agg(F.min("month"), F.max("month")).first())
    months = F.explode(F.sequence(first, F.add_months(last, 1), F.expr("interval 1 month"))).alias("month")
    grid = counts.select("category").distinct().select("category", months)
    return grid.join(counts, ["category", "month"], "left").select(
        "category", "month", F.when(F.col("month") <= last, F.coalesce("rentals", F.lit(0))).alias("rentals"))


def demand_forecast(monthly: DataFrame) -> DataFrame:
    """``monthly`` without its first month, with the ``forecast`` made before each month began.

    A forecast is the mean of past months, either of their numbers or of their daily rates times
    the days of the month.  Which of the two, and how many months it looks back, is chosen anew
    each month, for all categories together: the way with the smallest absolute errors over the
    last year.  Only earlier months decide, so a forecast never changes once its month has begun.
    """
    days = F.dayofmonth(F.last_day("month"))
    past = Window.partitionBy("category").orderBy("month")
    ways = [F.avg(F.col("rentals") / unit).over(past.rowsBetween(-span, -1)) * unit for unit in (F.lit(1), days) for span in SPANS]
    tried = monthly.select("category", "month", "rentals", F.array(*ways).alias("forecasts"))
    tried = tried.where(F.col("forecasts")[0].isNotNull())
    errors = tried.groupBy("month").agg(*(F.coalesce(F.sum(F.abs(F.col("rentals") - F.col("forecasts")[i])), F.lit(0.0)).alias(f"error_{i}")
                                          for i in range(len(ways))))
    # One row per month.  Equal errors, as in the first months, go to the last month's number, which follows a change at once.
    judged = Window.orderBy("month").rowsBetween(-JUDGED_MONTHS, -1)
    error = lambda i: F.round(F.coalesce(F.sum(f"error_{i}").over(judged), F.lit(0.0)), 6)
    best = errors.select("month", F.least(*(F.struct(error(i).alias("error"), F.lit(i).alias("way")) for i in range(len(ways)))).alias("best"))
    return tried.join(F.broadcast(best), "month").select("category", "month", "rentals", F.get("forecasts", F.col("best.way")).alias("forecast"))


def film_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next month's rentals per film category, for planning purchases."""
    return demand_forecast(monthly_rentals(**read_tables(spark, root, "rental", "inventory", "film_category", "category")))

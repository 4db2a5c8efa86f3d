"""Rental analyses over time and across renters: peak demand, films rented together, retention.

The walk-in account holds about a tenth of all rentals, and popular films attract many.  Rows
are therefore reduced to what an analysis counts before they are dealt by renter or film, and
running sums go day by day, so no task ever sees all rentals of a hot key in one piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import MICROS_PER_DAY, utc_month_start
from quarry.plans.store import prefix_max_before
from quarry.tables import read_tables

# Films of one renter that one task pairs with all films of that renter.
PAIRED_FILMS = 1000


def peak_demand(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per film in stock: its copies, the most rentals out at one instant, and the earliest such instant.

    A rental is out from its rental date to just before its return date, or for good when it
    was never returned; one returned at or before its start never was out.  Each start adds one
    and each return takes one away.  The sums run within a film's day first; a day's peak then
    only needs the number that was out when the day began.
    """
    held = rental.where("rental_date is not null and (return_date is null or return_date > rental_date)").select(
        "inventory_id", F.unix_micros("rental_date").alias("start"), F.unix_micros("return_date").alias("end"))
    copies = inventory.select("inventory_id", "film_id")
    changes = (held.join(copies, "inventory_id")
               .select("film_id", F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                                                   F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))))
               .where("at is not null").groupBy("film_id", "at").agg(F.sum("change").alias("change")))
    within_day = Window.partitionBy("film_id", "day").orderBy("at")
    days = (changes.withColumn("day", F.floor(F.col("at") / MICROS_PER_DAY))
            .select("film_id", "day", "at", "change", F.sum("change").over(within_day).alias("out"))
            .groupBy("film_id", "day").agg(F.sum("change").alias("change"), F.max(F.struct("out", -F.col("at"))).alias("top")))
    before = Window.partitionBy("film_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(before), F.lit(0))
    peaks = (days.select("film_id", F.struct((carried + F.col("top.out")).alias("out"), F.col("top.col2").alias("before")).alias("top"))
             .groupBy("film_id").agg(F.max("top").alias("top")))
    return copies.groupBy("film_id").agg(F.count("*").alias("copies")).join(peaks, "film_id", "left").select(
        "film_id", "copies", F.coalesce("top.out", F.lit(0)).cast("bigint").alias("peak_out"),
        F.timestamp_micros(-F.col("top.before")).alias("peak_at"))


FILM_PEAK_DEMAND_SQL = """
WITH held AS (
  SELECT film_id, rental_date, return_date FROM rental JOIN inventory USING (inventory_id)
  WHERE return_date IS NULL OR return_date > rental_date
), counted AS (
  SELECT film_id, s.rental_date AS moment, count(*) AS n_out
  FROM (SELECT DISTINCT film_id, rental_date FROM held) s JOIN held h USING (film_id)
  WHERE h.rental_date <= s.rental_date AND (h.return_date IS NULL OR h.return_date > s.rental_date)
  GROUP BY film_id, s.rental_date
), peaks AS (
  SELECT film_id, n_out, moment FROM counted
  QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY n_out DESC, moment) = 1
)
SELECT film_id, copies, coalesce(n_out, 0) AS peak_out, moment AS peak_at
FROM (SELECT film_id, count(*) AS copies FROM inventory GROUP BY film_id) LEFT JOIN peaks USING (film_id)
"""


def rented_together(rental: DataFrame, inventory: DataFrame, k: int = 5) -> DataFrame:
    """Per film, the ``k`` other films that most of its renters also rented, at least two of them.

    Ties go to the smaller film id.  The renter with the most films adds one to each pair of its
    films.  A pair that nobody else rented is left out anyway, so that renter's pairs are never
    listed: its films are marked, and a pair from others counts one more if both are marked.
    Any other renter of many films has its pairs split over tasks.
    """
    rented = (rental.select("inventory_id", "customer_id").distinct().join(inventory.select("inventory_id", "film_id"), "inventory_id")
              .where("customer_id is not null and film_id is not null").select("customer_id", "film_id").distinct())
    films = rented.groupBy("customer_id").agg(F.count("*").alias("films"))
    largest = F.broadcast(films.orderBy(F.desc("films"), "customer_id").limit(1).select("customer_id"))
    marked = rented.join(largest, "customer_id").select("film_id", F.lit(True).alias("marked"))
    others = (rented.join(largest, "customer_id", "left_anti").join(marked, "film_id", "left").join(films, "customer_id")
              .select("customer_id", "film_id", F.coalesce("marked", F.lit(False)).alias("marked"),
                      F.ceil(F.col("films") / PAIRED_FILMS).cast("int").alias("parts")))
    left = others.withColumn("part", F.pmod(F.xxhash64("film_id"), "parts").cast("int"))
    right = others.select("customer_id", F.col("film_id").alias("other_film_id"), F.col("marked").alias("other_marked"),
                          F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = (left.join(right, ["customer_id", "part"]).where("film_id < other_film_id").groupBy("film_id", "other_film_id")
             .agg((F.count("*") + F.max((F.col("marked") & F.col("other_marked")).cast("int"))).alias("renters")).where("renters >= 2"))
    both = pairs.select("renters", F.inline(F.array(F.struct("film_id", "other_film_id"),
                                                    F.struct(F.col("other_film_id").alias("film_id"), F.col("film_id").alias("other_film_id")))))
    order = Window.partitionBy("film_id").orderBy(F.desc("renters"), "other_film_id")
    return both.select("film_id", "other_film_id", "renters", F.row_number().over(order).alias("rank")).where(F.col("rank") <= k)


FILM_RENTED_TOGETHER_SQL = """
WITH rented AS (SELECT DISTINCT customer_id, film_id FROM rental JOIN inventory USING (inventory_id))
SELECT * FROM (
  SELECT a.film_id, b.film_id AS other_film_id, count(*) AS renters,
         row_number() OVER (PARTITION BY a.film_id ORDER BY count(*) DESC, b.film_id) AS rank
  FROM rented a JOIN rented b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id
  GROUP BY a.film_id, b.film_id HAVING count(*) >= 2)
WHERE rank <= 5
"""


def cohort_retention(rental: DataFrame) -> DataFrame:
    """Per month of first rental and per later month, how many of those renters rented again.

    ``months_after`` is 0 in the cohort's own month, where every renter counts.
    """
    active = rental.where("customer_id is not null and rental_date is not null").select(
        "customer_id", utc_month_start("rental_date").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    counts = active.select("month", first.alias("cohort")).groupBy("cohort", "month").agg(F.count("*").alias("renters"))
    months = lambda column: F.year(column) * 12 + F.month(column)
    # One row per pair of months remains, and the cohort's own month holds all of its renters.
    return counts.select("cohort", (months("month") - months("cohort")).alias("months_after"), "renters",
                         (F.col("renters") / F.max("renters").over(Window.partitionBy("cohort"))).alias("share"))


RENTER_COHORT_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', timezone('UTC', rental_date)) AS DATE) AS month FROM rental
), cohorts AS (SELECT customer_id, min(month) AS cohort FROM active GROUP BY customer_id)
SELECT cohort, date_diff('month', cohort, month) AS months_after, count(*) AS renters,
       count(*) / (SELECT count(*) FROM cohorts c WHERE c.cohort = o.cohort) AS share
FROM active JOIN cohorts o USING (customer_id) GROUP BY cohort, month
"""


def late_entries(rental: DataFrame) -> DataFrame:
    """Rentals entered after one with a later rental date, and the whole days between the two dates."""
    entered = prefix_max_before(rental.select("rental_id", "staff_id", "rental_date"), "rental_id", "rental_date", name="newest_before")
    late = F.unix_micros("newest_before") - F.unix_micros("rental_date")
    return entered.where("newest_before > rental_date").select(
        "rental_id", "staff_id", "rental_date", "newest_before", F.floor(late / MICROS_PER_DAY).cast("bigint").alias("days_late"))


RENTAL_LATE_ENTRIES_SQL = """
SELECT rental_id, staff_id, rental_date, newest_before,
       (epoch_us(newest_before) - epoch_us(rental_date)) // 86400000000 AS days_late
FROM (SELECT *, max(rental_date) OVER (ORDER BY rental_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS newest_before FROM rental)
WHERE newest_before > rental_date
"""


def lapsed_by_city(rental: DataFrame, renter: DataFrame) -> DataFrame:
    """Per city name and month, the renters whose last rental fell in that month."""
    last = rental.groupBy("customer_id").agg(F.max("rental_date").alias("last"))
    return (renter.select("customer_id", "city").join(last, "customer_id").where("last is not null")
            .groupBy("city", utc_month_start("last").alias("month")).agg(F.count("*").alias("renters")))


RENTER_LAPSED_BY_CITY_SQL = """
SELECT city, CAST(date_trunc('month', timezone('UTC', last)) AS DATE) AS month, count(*) AS renters
FROM renter JOIN (SELECT customer_id, max(rental_date) AS last FROM rental GROUP BY customer_id) USING (customer_id)
GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- runners

def film_peak_demand(spark: SparkSession, root: str) -> DataFrame:
    """The most copies of each film that were out at once, against the copies in stock."""
    return peak_demand(**read_tables(spark, root, "rental", "inventory"))


def film_rented_together(spark: SparkSession, root: str) -> DataFrame:
    """For each film, the five films that most of its renters also rented, for recommendations."""
    return rented_together(**read_tables(spark, root, "rental", "inventory"))


def renter_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many renters of each first month came back in each later month."""
    return cohort_retention(**read_tables(spark, root, "rental"))


def rental_late_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every rental that was entered late, for auditing the store's entry process."""
    return late_entries(**read_tables(spark, root, "rental"))


def renter_lapsed_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Renters by city and month of their last rental, to follow churn."""
    return lapsed_by_city(**read_tables(spark, root, "rental", "renter"))


REPORT_SQL = {
    "film_peak_demand": FILM_PEAK_DEMAND_SQL,
    "film_rented_together": FILM_RENTED_TOGETHER_SQL,
    "renter_cohort_retention": RENTER_COHORT_RETENTION_SQL,
    "rental_late_entries": RENTAL_LATE_ENTRIES_SQL,
    "renter_lapsed_by_city": RENTER_LAPSED_BY_CITY_SQL,
}

"""Rental-store reports: films, categories, actors, copies, renters and rentals.

Rentals are the large, skewed table (one walk-in account holds about a tenth of them and
popular copies attract many).  Every report that only needs counts or sums of rentals first
aggregates rentals by the join key it needs next (``inventory_id`` or ``customer_id``), so the
skewed keys collapse map-side before any join, and the dimension joins run on far fewer rows.
The one fixed-size table, ``category`` (a closed list of genres), is broadcast explicitly;
every other join is left to Spark's size-checked broadcast threshold and AQE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import classify_first_match, utc_month_start, whole_hours_between
from quarry.operators.relational import top_n_with_ties, top_row_per_group
from quarry.streaming.running import running_totals
from quarry.tables import read_tables

MONEY = "decimal(14,2)"


# --------------------------------------------------------------------------- shared pieces

def _categories(category: DataFrame) -> DataFrame:
    # The category list is a fixed, closed set of genres: broadcasting it is bounded.
    return F.broadcast(category.select("category_id", F.col("name").alias("category")))


def film_category_names(film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Distinct (film_id, category name) pairs; a film may carry several names."""
    return film_category.select("film_id", "category_id").join(_categories(category), "category_id").select(
        "film_id", "category").distinct()


def rentals_per_copy(rental: DataFrame) -> DataFrame:
    """Rental count per inventory_id, aggregated map-side before any join."""
    return rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("rentals"))


def rentals_per_film(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rental count per film over the copies that exist in inventory."""
    per_copy = rentals_per_copy(rental)
    return (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .groupBy("film_id").agg(F.sum("rentals").alias("rentals")))


def rental_hours(rental: DataFrame) -> DataFrame:
    """Rentals with ``hours``: whole elapsed hours, truncated toward zero; null if unreturned."""
    return rental.withColumn("hours", whole_hours_between("rental_date", "return_date"))


# --------------------------------------------------------------------------- reports

def count_by_category(category: DataFrame, film_category: DataFrame, film: DataFrame) -> DataFrame:
    """Films per category name (a film counts once per category listing), largest first."""
    joined = (film_category.select("film_id", "category_id")
              .join(_categories(category), "category_id")
              .join(film.select("film_id"), "film_id"))
    return (joined.groupBy(F.col("category").alias("name")).agg(F.count(F.lit(1)).alias("movie_count"))
            .orderBy(F.desc("movie_count"), F.asc("name")))


FILM_COUNT_BY_CATEGORY_SQL = """
SELECT c.name, count(*) AS movie_count
FROM category c JOIN film_category fc USING (category_id) JOIN film f USING (film_id)
GROUP BY c.name ORDER BY movie_count DESC, c.name
"""


def top_rented_actors(actor: DataFrame, film_actor: DataFrame, film: DataFrame, inventory: DataFrame,
                      rental: DataFrame, k: int = 10) -> DataFrame:
    """The k actors (by id) whose films' copies were rented most; ties by actor_id."""
    per_film = rentals_per_film(rental, inventory).join(film.select("film_id"), "film_id")
    per_actor = (film_actor.select("actor_id", "film_id").join(per_film, "film_id")
                 .groupBy("actor_id").agg(F.sum("rentals").alias("rental_count")))
    named = per_actor.join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
    return (named.orderBy(F.desc("rental_count"), F.asc("actor_id")).limit(k)
            .select("actor_id", "first_name", "last_name", F.col("rental_count").cast("bigint")))


FILM_TOP_RENTED_ACTORS_SQL = """
SELECT a.actor_id, a.first_name, a.last_name, count(*) AS rental_count
FROM actor a JOIN film_actor fa USING (actor_id) JOIN film f USING (film_id)
JOIN inventory i USING (film_id) JOIN rental r USING (inventory_id)
GROUP BY a.actor_id, a.first_name, a.last_name
ORDER BY rental_count DESC, a.actor_id LIMIT 10
"""


def top_spend_category(rental: DataFrame, inventory: DataFrame, film: DataFrame, film_category: DataFrame,
                       category: DataFrame) -> DataFrame:
    """The category whose rentals add up to the largest sum of the film's rental_rate."""
    per_film = rentals_per_film(rental, inventory)
    spend = per_film.join(film.select("film_id", "rental_rate"), "film_id").select(
        "film_id", (F.col("rental_rate") * F.col("rentals")).alias("spent"))
    listed = film_category.select("film_id", "category_id").join(_categories(category), "category_id")
    totals = spend.join(listed, "film_id").groupBy("category").agg(F.sum("spent").cast(MONEY).alias("total_spent"))
    return totals.orderBy(F.desc("total_spent"), F.asc("category")).limit(1)


FILM_TOP_SPEND_CATEGORY_SQL = """
SELECT c.name AS category, CAST(sum(f.rental_rate) AS DECIMAL(14,2)) AS total_spent
FROM rental r JOIN inventory i USING (inventory_id) JOIN film f USING (film_id)
JOIN film_category fc USING (film_id) JOIN category c USING (category_id)
GROUP BY c.name ORDER BY total_spent DESC, category LIMIT 1
"""


def not_in_inventory(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Titles of films without any copy, by title."""
    return film.join(inventory.select("film_id"), "film_id", "left_anti").select("title").orderBy("title")


FILM_NOT_IN_INVENTORY_SQL = """
SELECT f.title FROM film f
WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id)
ORDER BY f.title
"""


def top_category_actors(actor: DataFrame, film_actor: DataFrame, film_category: DataFrame, category: DataFrame,
                        name: str = "Children", n: int = 3) -> DataFrame:
    """Actor names with the n highest film counts in one category, ties kept; namesakes merge."""
    chosen = category.where(F.col("name") == F.lit(name)).select("category_id")
    films = film_category.select("film_id", "category_id").join(F.broadcast(chosen), "category_id")
    counts = (film_actor.select("actor_id", "film_id").join(films, "film_id")
              .join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
              .groupBy("first_name", "last_name").agg(F.count(F.lit(1)).alias("count_films")))
    return top_n_with_ties(counts, "count_films", n)


FILM_TOP_CATEGORY_ACTORS_SQL = """
WITH counts AS (
  SELECT a.first_name, a.last_name, count(*) AS count_films
  FROM actor a JOIN film_actor fa USING (actor_id) JOIN film_category fc USING (film_id)
  JOIN category c USING (category_id)
  WHERE c.name = 'Children'
  GROUP BY a.first_name, a.last_name
)
SELECT first_name, last_name, count_films FROM (
  SELECT *, dense_rank() OVER (ORDER BY count_films DESC) AS dr FROM counts
) WHERE dr <= 3
"""


def city_activity(renter: DataFrame) -> DataFrame:
    """Active and inactive renters per city name, most inactive first."""
    return (renter.groupBy("city").agg(
        F.count_if(F.col("active") == 1).alias("active_customers"),
        F.count_if(F.col("active") == 0).alias("inactive_customers"),
    ).orderBy(F.desc("inactive_customers"), F.asc("city")))


FILM_CITY_ACTIVITY_SQL = """
SELECT city, count(*) FILTER (WHERE active = 1) AS active_customers,
       count(*) FILTER (WHERE active = 0) AS inactive_customers
FROM renter GROUP BY city ORDER BY inactive_customers DESC, city
"""


def city_class(city: str = "city"):
    """'Starts with A' (upper-cased name starts with A), else 'Has hyphen', else null."""
    c = F.col(city)
    return classify_first_match([
        (F.upper(c).startswith("A"), "Starts with A"),
        (c.contains("-"), "Has hyphen"),
    ])


def top_hours_by_city_class(renter: DataFrame, rental: DataFrame, inventory: DataFrame,
                            film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Per city class, the film category with the most whole rental hours.

    Hours are summed per (renter, copy) before any join, so the rentals of a very busy renter
    never meet in one task, and per (class, copy) before the copy, film and category joins.
    """
    classed = renter.select("customer_id", city_class().alias("city_category")).where(
        F.col("city_category").isNotNull())
    per_copy = (rental_hours(rental.select("customer_id", "inventory_id", "rental_date", "return_date"))
                .groupBy("customer_id", "inventory_id").agg(F.sum("hours").alias("hours"))
                .join(classed, "customer_id")
                .groupBy("city_category", "inventory_id").agg(F.sum("hours").alias("hours")))
    listed = film_category.select("film_id", "category_id").join(_categories(category), "category_id", "left")
    per_cat = (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
               .join(listed, "film_id", "left")
               .groupBy("city_category", F.col("category").alias("film_category"))
               .agg(F.sum("hours").alias("max_total_rental_hours")))
    best = top_row_per_group(per_cat, ["city_category"], [
        F.col("max_total_rental_hours").desc_nulls_last(), F.col("film_category").asc_nulls_last()])
    return best.select("city_category", "film_category", F.col("max_total_rental_hours").cast("bigint"))


FILM_TOP_HOURS_BY_CITY_CLASS_SQL = """
WITH classed AS (
  SELECT customer_id,
         CASE WHEN upper(city) LIKE 'A%' THEN 'Starts with A'
              WHEN city LIKE '%-%' THEN 'Has hyphen' END AS city_category
  FROM renter
), hours AS (
  SELECT cl.city_category, c.name AS film_category,
         (epoch_us(r.return_date) - epoch_us(r.rental_date)) // 3600000000 AS h
  FROM rental r JOIN classed cl USING (customer_id)
  JOIN inventory i USING (inventory_id)
  LEFT JOIN film_category fc ON fc.film_id = i.film_id
  LEFT JOIN category c ON c.category_id = fc.category_id
  WHERE cl.city_category IS NOT NULL
), sums AS (
  SELECT city_category, film_category, CAST(sum(h) AS BIGINT) AS max_total_rental_hours
  FROM hours GROUP BY city_category, film_category
)
SELECT city_category, film_category, max_total_rental_hours FROM (
  SELECT *, row_number() OVER (PARTITION BY city_category
      ORDER BY max_total_rental_hours DESC NULLS LAST, film_category ASC NULLS LAST) AS rn
  FROM sums
) WHERE rn = 1
"""


def rank_in_category(rental: DataFrame, inventory: DataFrame, film: DataFrame, film_category: DataFrame,
                     category: DataFrame, n: int = 3) -> DataFrame:
    """The n most rented films of each category name by dense rank, ties kept."""
    per_film = rentals_per_film(rental, inventory).where(F.col("rentals") > 0)
    ranked_in = (film_category_names(film_category, category).join(per_film, "film_id")
                 .join(film.select("film_id", "title"), "film_id"))
    top = top_n_with_ties(ranked_in, "rentals", n, keys=["category"], rank_col="rank")
    return top.select("category", "film_id", "title", F.col("rentals").cast("bigint"), F.col("rank").cast("int"))


FILM_RANK_IN_CATEGORY_SQL = """
WITH per_film AS (
  SELECT i.film_id, count(*) AS rentals FROM rental r JOIN inventory i USING (inventory_id) GROUP BY i.film_id
), names AS (
  SELECT DISTINCT fc.film_id, c.name AS category FROM film_category fc JOIN category c USING (category_id)
), ranked AS (
  SELECT n.category, p.film_id, f.title, p.rentals,
         dense_rank() OVER (PARTITION BY n.category ORDER BY p.rentals DESC) AS rank
  FROM names n JOIN per_film p USING (film_id) JOIN film f ON f.film_id = p.film_id
)
SELECT category, film_id, title, rentals, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 3
"""


def stocked_never_rented(film: DataFrame, inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Films with at least one copy where no copy was ever rented, with their copy count."""
    copies = inventory.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    rented_copies = inventory.select("inventory_id", "film_id").join(
        rental.select("inventory_id").distinct(), "inventory_id", "left_semi")
    rented_films = rented_copies.select("film_id").distinct()
    return (copies.join(rented_films, "film_id", "left_anti")
            .join(film.select("film_id", "title"), "film_id")
            .select("film_id", "title", "copies"))


FILM_STOCKED_NEVER_RENTED_SQL = """
SELECT f.film_id, f.title, count(*) AS copies
FROM film f JOIN inventory i USING (film_id)
WHERE NOT EXISTS (SELECT 1 FROM inventory i2 JOIN rental r ON r.inventory_id = i2.inventory_id
                  WHERE i2.film_id = f.film_id)
GROUP BY f.film_id, f.title
"""


def namesakes(actor: DataFrame, film_actor: DataFrame) -> DataFrame:
    """Actor names held by two or more ids, with the distinct films of all those ids."""
    names = actor.groupBy("first_name", "last_name").agg(F.count_distinct("actor_id").alias("actors")).where(
        F.col("actors") >= 2)
    ids = actor.select("actor_id", "first_name", "last_name").join(
        names.select("first_name", "last_name"), ["first_name", "last_name"], "left_semi")
    films = (ids.join(film_actor.select("actor_id", "film_id"), "actor_id")
             .groupBy("first_name", "last_name").agg(F.count_distinct("film_id").alias("films")))
    return names.join(films, ["first_name", "last_name"], "left").select(
        "first_name", "last_name", "actors", F.coalesce("films", F.lit(0)).cast("bigint").alias("films"))


ACTOR_NAMESAKES_SQL = """
WITH names AS (
  SELECT first_name, last_name, count(DISTINCT actor_id) AS actors FROM actor
  GROUP BY first_name, last_name HAVING count(DISTINCT actor_id) >= 2
)
SELECT n.first_name, n.last_name, n.actors,
  (SELECT count(DISTINCT fa.film_id) FROM actor a JOIN film_actor fa USING (actor_id)
   WHERE a.first_name = n.first_name AND a.last_name = n.last_name) AS films
FROM names n
"""


def hours_by_city(rental: DataFrame, renter: DataFrame) -> DataFrame:
    """Rentals, unreturned rentals and total whole hours per renter city.

    Rentals are first reduced to one row per customer (the walk-in account included), then
    joined to renters and summed per city.
    """
    per_customer = rental_hours(rental.select("customer_id", "rental_date", "return_date")).groupBy(
        "customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count_if(F.col("return_date").isNull()).alias("unreturned"),
        F.sum("hours").alias("total_hours"),
    )
    return city_totals(per_customer, renter)


def city_totals(per_customer: DataFrame, renter: DataFrame) -> DataFrame:
    """Sum per-customer rental totals up to renter cities."""
    return (per_customer.join(renter.select("customer_id", "city"), "customer_id")
            .groupBy("city").agg(
                F.sum("rentals").cast("bigint").alias("rentals"),
                F.sum("unreturned").cast("bigint").alias("unreturned"),
                F.sum("total_hours").cast("bigint").alias("total_hours")))


RENTAL_HOURS_BY_CITY_SQL = """
SELECT c.city, count(*) AS rentals, count(*) FILTER (WHERE r.return_date IS NULL) AS unreturned,
       CAST(sum((epoch_us(r.return_date) - epoch_us(r.rental_date)) // 3600000000) AS BIGINT) AS total_hours
FROM rental r JOIN renter c USING (customer_id)
GROUP BY c.city
"""


def hours_quantiles_approx(rental: DataFrame, inventory: DataFrame, film_category: DataFrame,
                           category: DataFrame) -> DataFrame:
    """Count, median and 90th percentile of whole rental hours per category.

    Rentals are counted per (copy, hours) before the joins and per (category, hours) after them;
    running counts over the few distinct hours then give the smallest value that reaches each rank.
    """
    returned = rental_hours(rental.where(F.col("return_date").isNotNull()).select(
        "inventory_id", "rental_date", "return_date")).groupBy("inventory_id", "hours").agg(F.count(F.lit(1)).alias("n"))
    listed = film_category.select("film_id", "category_id").join(_categories(category), "category_id", "left")
    labelled = (returned.join(inventory.select("inventory_id", "film_id"), "inventory_id")
                .join(listed, "film_id", "left").groupBy("category", "hours").agg(F.sum("n").alias("n")))
    known = F.when(F.col("hours").isNotNull(), F.col("n"))
    in_category = Window.partitionBy("category")
    ranked = labelled.select("category", "hours", "n", F.sum(known).over(in_category).alias("known"),
                             F.sum(known).over(in_category.orderBy("hours")).alias("reached"))
    at = lambda percent: F.min(F.when(100 * F.col("reached") >= percent * F.col("known"), F.col("hours"))).cast("bigint")
    return ranked.groupBy("category").agg(F.sum("n").alias("n"), at(50).alias("p50"), at(90).alias("p90"))


def monthly_category_revenue(rental: DataFrame, inventory: DataFrame, film: DataFrame, film_category: DataFrame,
                             category: DataFrame) -> DataFrame:
    """Rentals and exact rental-rate revenue per UTC calendar month and category name."""
    per_copy = rental.select(utc_month_start("rental_date").alias("month"), "inventory_id").groupBy(
        "month", "inventory_id").agg(F.count(F.lit(1)).alias("rentals"))
    per_film = (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("month", "film_id").agg(F.sum("rentals").alias("rentals"))
                .join(film.select("film_id", "rental_rate"), "film_id"))
    listed = film_category.select("film_id", "category_id").join(_categories(category), "category_id", "left")
    return (per_film.join(listed, "film_id", "left")
            .groupBy("month", "category").agg(
                F.sum("rentals").cast("bigint").alias("rentals"),
                F.sum(F.col("rental_rate") * F.col("rentals")).cast(MONEY).alias("revenue")))


RENTAL_MONTHLY_CATEGORY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', r.rental_date)) AS DATE) AS month, c.name AS category,
       count(*) AS rentals, CAST(sum(f.rental_rate) AS DECIMAL(14,2)) AS revenue
FROM rental r JOIN inventory i USING (inventory_id) JOIN film f USING (film_id)
LEFT JOIN film_category fc ON fc.film_id = f.film_id LEFT JOIN category c ON c.category_id = fc.category_id
GROUP BY 1, 2
"""


def unreturned(rental: DataFrame, inventory: DataFrame, film: DataFrame, renter: DataFrame) -> DataFrame:
    """Every never-returned rental with its film (null if the copy or film is unknown) and renter city."""
    open_rentals = rental.where(F.col("return_date").isNull()).select(
        "rental_id", "rental_date", "customer_id", "inventory_id")
    return (open_rentals.join(inventory.select("inventory_id", "film_id"), "inventory_id", "left")
            .join(film.select("film_id", "title"), "film_id", "left")
            .join(renter.select("customer_id", "city"), "customer_id", "left")
            .select("rental_id", "rental_date", "customer_id",
                    F.when(F.col("title").isNotNull(), F.col("film_id")).alias("film_id"), "title", "city"))


RENTAL_UNRETURNED_SQL = """
SELECT r.rental_id, r.rental_date, r.customer_id, f.film_id, f.title, c.city
FROM rental r LEFT JOIN inventory i USING (inventory_id) LEFT JOIN film f ON f.film_id = i.film_id
LEFT JOIN renter c ON c.customer_id = r.customer_id
WHERE r.return_date IS NULL
"""


def rental_profile(rental: DataFrame, inventory: DataFrame, renter: DataFrame) -> DataFrame:
    """Per renter: rentals, distinct films, first and last rental, and returned share."""
    per_copy = rental.groupBy("customer_id", "inventory_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count_if(F.col("return_date").isNotNull()).alias("returned"),
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"),
    )
    per_customer = (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id", "left")
                    .groupBy("customer_id").agg(
                        F.sum("rentals").alias("rentals"),
                        F.count_distinct("film_id").alias("films"),
                        F.min("first_rental").alias("first_rental"),
                        F.max("last_rental").alias("last_rental"),
                        F.sum("returned").alias("returned")))
    return renter.select("customer_id", "city").join(per_customer, "customer_id", "left").select(
        "customer_id", "city",
        F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
        F.coalesce("films", F.lit(0)).cast("bigint").alias("films"),
        "first_rental", "last_rental",
        F.try_divide(F.col("returned").cast("double"), F.col("rentals").cast("double")).alias("returned_share"))


RENTER_RENTAL_PROFILE_SQL = """
SELECT c.customer_id, c.city, count(r.rental_id) AS rentals, count(DISTINCT i.film_id) AS films,
       min(r.rental_date) AS first_rental, max(r.rental_date) AS last_rental,
       CAST(count(r.return_date) AS DOUBLE) / NULLIF(count(r.rental_id), 0) AS returned_share
FROM renter c LEFT JOIN rental r USING (customer_id) LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY c.customer_id, c.city
"""


def top_category_per_renter(rental: DataFrame, inventory: DataFrame, film_category: DataFrame,
                            category: DataFrame) -> DataFrame:
    """Per customer, the category name rented most (ties by name)."""
    per_copy = rental.groupBy("customer_id", "inventory_id").agg(F.count(F.lit(1)).alias("rentals"))
    per_cat = (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
               .join(film_category_names(film_category, category), "film_id")
               .groupBy("customer_id", "category").agg(F.sum("rentals").alias("rentals")))
    best = top_row_per_group(per_cat, ["customer_id"], [F.desc("rentals"), F.asc("category")])
    return best.select("customer_id", "category", F.col("rentals").cast("bigint"))


RENTER_TOP_CATEGORY_SQL = """
WITH names AS (
  SELECT DISTINCT fc.film_id, c.name AS category FROM film_category fc JOIN category c USING (category_id)
), counts AS (
  SELECT r.customer_id, n.category, count(*) AS rentals
  FROM rental r JOIN inventory i USING (inventory_id) JOIN names n ON n.film_id = i.film_id
  GROUP BY r.customer_id, n.category
)
SELECT customer_id, category, rentals FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY rentals DESC, category) AS rn FROM counts
) WHERE rn = 1
"""


# --------------------------------------------------------------------------- runners

def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    tables = read_tables(spark, root, *names)
    return [tables[n] for n in names]


def film_count_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Films per category name (a film counts once per category listing), largest first. Reads the tables
    under ``root``."""
    return count_by_category(*_t(spark, root, "category", "film_category", "film"))


def film_top_rented_actors(spark: SparkSession, root: str) -> DataFrame:
    """The k actors (by id) whose films' copies were rented most; ties by actor_id. Reads the tables under
    ``root``."""
    return top_rented_actors(*_t(spark, root, "actor", "film_actor", "film", "inventory", "rental"))


def film_top_spend_category(spark: SparkSession, root: str) -> DataFrame:
    """The category whose rentals add up to the largest sum of the film's rental_rate. Reads the tables under
    ``root``."""
    return top_spend_category(*_t(spark, root, "rental", "inventory", "film", "film_category", "category"))


def film_not_in_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Titles of films without any copy, by title. Reads the tables under ``root``."""
    return not_in_inventory(*_t(spark, root, "film", "inventory"))


def film_top_category_actors(spark: SparkSession, root: str) -> DataFrame:
    """Actor names with the n highest film counts in one category, ties kept; namesakes merge. Reads the
    tables under ``root``."""
    return top_category_actors(*_t(spark, root, "actor", "film_actor", "film_category", "category"))


def film_city_activity(spark: SparkSession, root: str) -> DataFrame:
    """Active and inactive renters per city name, most inactive first. Reads the tables under ``root``."""
    return city_activity(*_t(spark, root, "renter"))


def film_top_hours_by_city_class(spark: SparkSession, root: str) -> DataFrame:
    """Per city class, the film category with the most whole rental hours. Reads the tables under ``root``."""
    return top_hours_by_city_class(*_t(spark, root, "renter", "rental", "inventory", "film_category", "category"))


def film_rank_in_category(spark: SparkSession, root: str) -> DataFrame:
    """The n most rented films of each category name by dense rank, ties kept. Reads the tables under ``root``."""
    return rank_in_category(*_t(spark, root, "rental", "inventory", "film", "film_category", "category"))


def film_stocked_never_rented(spark: SparkSession, root: str) -> DataFrame:
    """Films with at least one copy where no copy was ever rented, with their copy count. Reads the tables
    under ``root``."""
    return stocked_never_rented(*_t(spark, root, "film", "inventory", "rental"))


def actor_namesakes(spark: SparkSession, root: str) -> DataFrame:
    """Actor names held by two or more ids, with the distinct films of all those ids. Reads the tables under
    ``root``."""
    return namesakes(*_t(spark, root, "actor", "film_actor"))


def rental_hours_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Rentals, unreturned rentals and total whole hours per renter city. Reads the tables under ``root``."""
    return hours_by_city(*_t(spark, root, "rental", "renter"))


def rental_hours_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Exact count and approximate median / 90th percentile of whole rental hours per category. Reads the
    tables under ``root``."""
    return hours_quantiles_approx(*_t(spark, root, "rental", "inventory", "film_category", "category"))


def rental_monthly_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Rentals and exact rental-rate revenue per UTC calendar month and category name. Reads the tables under
    ``root``."""
    return monthly_category_revenue(*_t(spark, root, "rental", "inventory", "film", "film_category", "category"))


def rental_unreturned(spark: SparkSession, root: str) -> DataFrame:
    """Every never-returned rental with its film (null if the copy or film is unknown) and renter city. Reads
    the tables under ``root``."""
    return unreturned(*_t(spark, root, "rental", "inventory", "film", "renter"))


def renter_rental_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per renter: rentals, distinct films, first and last rental, and returned share. Reads the tables under
    ``root``."""
    return rental_profile(*_t(spark, root, "rental", "inventory", "renter"))


def renter_top_category(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, the category name rented most (ties by name). Reads the tables under ``root``."""
    return top_category_per_renter(*_t(spark, root, "rental", "inventory", "film_category", "category"))


REPORT_SQL = {
    "film_count_by_category": FILM_COUNT_BY_CATEGORY_SQL,
    "film_top_rented_actors": FILM_TOP_RENTED_ACTORS_SQL,
    "film_top_spend_category": FILM_TOP_SPEND_CATEGORY_SQL,
    "film_not_in_inventory": FILM_NOT_IN_INVENTORY_SQL,
    "film_top_category_actors": FILM_TOP_CATEGORY_ACTORS_SQL,
    "film_city_activity": FILM_CITY_ACTIVITY_SQL,
    "film_top_hours_by_city_class": FILM_TOP_HOURS_BY_CITY_CLASS_SQL,
    "film_rank_in_category": FILM_RANK_IN_CATEGORY_SQL,
    "film_stocked_never_rented": FILM_STOCKED_NEVER_RENTED_SQL,
    "actor_namesakes": ACTOR_NAMESAKES_SQL,
    "rental_hours_by_city": RENTAL_HOURS_BY_CITY_SQL,
    "rental_monthly_category_revenue": RENTAL_MONTHLY_CATEGORY_REVENUE_SQL,
    "rental_unreturned": RENTAL_UNRETURNED_SQL,
    "renter_rental_profile": RENTER_RENTAL_PROFILE_SQL,
    "renter_top_category": RENTER_TOP_CATEGORY_SQL,
}


# --------------------------------------------------------------------------- streamed totals

def rental_rows_stream(spark: SparkSession, source: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Rentals read as a stream of Parquet files landed in ``source``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def stream_category_counts(spark: SparkSession, rentals: DataFrame, inventory: DataFrame, film_category: DataFrame,
                           category: DataFrame, checkpoint: str, store: str) -> DataFrame:
    """Running rentals per category name from a rental stream; published after each trigger.

    Rentals join the static copy and category tables; uncategorised films count under a
    null category and two-category films count in both.
    """
    listed = film_category.select("film_id", "category_id").join(_categories(category), "category_id", "left")
    copies = inventory.select("inventory_id", "film_id").join(listed, "film_id", "left").select("inventory_id", "category")
    return running_totals(spark, rentals.select("inventory_id").join(copies, "inventory_id"), ["category"],
                          {"rental_count": F.count(F.lit(1))}, checkpoint, store)


def stream_city_hours(spark: SparkSession, rentals: DataFrame, renter: DataFrame, checkpoint: str,
                      store: str) -> DataFrame:
    """Running rentals, unreturned rentals and whole hours per renter city from a rental stream."""
    rows = rental_hours(rentals.select("customer_id", "rental_date", "return_date")).join(
        renter.select("customer_id", "city"), "customer_id")
    totals = {"rentals": F.count(F.lit(1)), "unreturned": F.count_if(F.col("return_date").isNull()), "total_hours": F.sum("hours")}
    return running_totals(spark, rows, ["city"], totals, checkpoint, store)


# --------------------------------------------------------------------------- data-quality reports

def prefix_max_before(df: DataFrame, order: str, value: str, block_size: int = 1 << 16,
                      name: str = "prior_max") -> DataFrame:
    """Add the maximum of ``value`` over all rows with a smaller ``order`` (null for the first).

    A single running maximum over a whole table would need one task to see every row.
    Instead rows are cut into blocks of ``block_size`` consecutive ``order`` values: each
    block's maximum is prefix-maxed over the blocks, and the running maximum inside a block
    only spans that block.  Sparse values can make many blocks; these are cut into blocks again.
    """
    blocked = df.withColumn("__blk", F.floor(F.col(order) / F.lit(block_size)))
    per_block = blocked.groupBy("__blk").agg(F.max(value).alias("__bmax"))
    low, high = df.agg(F.min(order), F.max(order)).first()
    if low is not None and high - low > block_size * block_size:
        carried = prefix_max_before(per_block.withColumnRenamed("__blk", "__key"), "__key", "__bmax", block_size,
                                    "__above").select(F.col("__key").alias("__blk"), F.col("__above").alias("__carry"))
    else:
        earlier_blocks = Window.orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
        carried = per_block.select("__blk", F.max("__bmax").over(earlier_blocks).alias("__carry"))
    inside = Window.partitionBy("__blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("__local", F.max(value).over(inside))
    return local.join(carried, "__blk", "left").withColumn(
        name, F.greatest(F.col("__local"), F.col("__carry"))).drop("__blk", "__local", "__carry")


def data_quality_by_month(rental: DataFrame) -> DataFrame:
    """Per UTC month of rental_date: rentals, never returned, returned before rented,
    returned within an hour, and entered late (an earlier rental_id has a later rental_date)."""
    base = rental.select("rental_id", "rental_date", "return_date")
    flagged = prefix_max_before(base, "rental_id", "rental_date")
    delta = F.unix_micros("return_date") - F.unix_micros("rental_date")
    return flagged.groupBy(utc_month_start("rental_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count_if(F.col("return_date").isNull()).alias("unreturned"),
        F.count_if(delta < 0).alias("returned_before_rented"),
        F.count_if((delta >= 0) & (delta < F.lit(3_600_000_000))).alias("under_one_hour"),
        F.count_if(F.col("prior_max") > F.col("rental_date")).alias("entered_late"),
    )


RENTAL_DATA_QUALITY_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', rental_date)) AS DATE) AS month, count(*) AS rentals,
       count(*) FILTER (WHERE return_date IS NULL) AS unreturned,
       count(*) FILTER (WHERE return_date < rental_date) AS returned_before_rented,
       count(*) FILTER (WHERE return_date >= rental_date
                        AND epoch_us(return_date) - epoch_us(rental_date) < 3600000000) AS under_one_hour,
       count(*) FILTER (WHERE prior_max > rental_date) AS entered_late
FROM (SELECT *, max(rental_date) OVER (ORDER BY rental_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS prior_max FROM rental)
GROUP BY 1
"""


def duplicate_titles(film: DataFrame) -> DataFrame:
    """Titles (ignoring surrounding spaces) held by more than one film, with how many films
    and how many differently stored spellings share them."""
    return (film.groupBy(F.trim("title").alias("title")).agg(
        F.count(F.lit(1)).alias("films"), F.count_distinct("title").alias("spellings"),
        F.min("film_id").alias("first_film_id"))
        .where(F.col("films") > 1))


FILM_DUPLICATE_TITLES_SQL = """
SELECT trim(title) AS title, count(*) AS films, count(DISTINCT title) AS spellings, min(film_id) AS first_film_id
FROM film GROUP BY trim(title) HAVING count(*) > 1
"""


def rental_data_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month of rental_date: rentals, never returned, returned before rented, returned within an
    hour, and entered late (an earlier rental_id has a later rental_date). Reads the tables under ``root``."""
    return data_quality_by_month(*_t(spark, root, "rental"))


def film_duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles (ignoring surrounding spaces) held by more than one film, with how many films and how many
    differently stored spellings share them. Reads the tables under ``root``."""
    return duplicate_titles(*_t(spark, root, "film"))


REPORT_SQL["rental_data_quality"] = RENTAL_DATA_QUALITY_SQL
REPORT_SQL["film_duplicate_titles"] = FILM_DUPLICATE_TITLES_SQL


def store_utilisation(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per store: copies, distinct films, copies rented at least once, rentals of its copies
    and rentals still open.  Rentals are reduced to one row per copy before the join."""
    per_copy = rental.groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.count_if(F.col("return_date").isNull()).alias("open"))
    copies = inventory.select("inventory_id", "film_id", "store_id").join(per_copy, "inventory_id", "left")
    return copies.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("film_id").alias("films"),
        F.count_if(F.col("rentals") > 0).alias("rented_copies"),
        F.coalesce(F.sum("rentals"), F.lit(0)).cast("bigint").alias("rentals"),
        F.coalesce(F.sum("open"), F.lit(0)).cast("bigint").alias("open_rentals"),
    )


INVENTORY_STORE_UTILISATION_SQL = """
WITH per_copy AS (
  SELECT inventory_id, count(*) AS rentals, count(*) FILTER (WHERE return_date IS NULL) AS open
  FROM rental GROUP BY inventory_id
)
SELECT i.store_id, count(*) AS copies, count(DISTINCT i.film_id) AS films,
       count(*) FILTER (WHERE p.rentals > 0) AS rented_copies,
       CAST(coalesce(sum(p.rentals), 0) AS BIGINT) AS rentals, CAST(coalesce(sum(p.open), 0) AS BIGINT) AS open_rentals
FROM inventory i LEFT JOIN per_copy p USING (inventory_id) GROUP BY i.store_id
"""


def inventory_store_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Per store: copies, distinct films, copies rented at least once, rentals of its copies and rentals
    still open. Rentals are reduced to one row per copy before the join. Reads the tables under ``root``."""
    return store_utilisation(*_t(spark, root, "inventory", "rental"))


REPORT_SQL["inventory_store_utilisation"] = INVENTORY_STORE_UTILISATION_SQL

"""App-catalog reports over listing lines landed as CSV text.

All listing fields arrive as text; ``NULL``, ``null`` and empty fields mean missing.  The
latest line of an app (highest landing file, then line number) is its current listing.  One
developer holds about a tenth of all lines, so per-developer figures are plain aggregates
(partial aggregation map-side), never per-developer windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import null_tokens
from quarry.operators.relational import latest_by_key
from quarry.operators.stats import approx_quartiles, grouped_describe
from quarry.sources.sinks import write_quarantine
from quarry.session import work_dir
from quarry.tables import read_table

# The sixteen text fields of a listing line, in file order.
LISTING_FIELDS = (
    "app_id", "title", "developer_id", "developer_name", "store_url", "seller_site", "age_rating",
    "avg_rating", "rating_count", "released", "updated", "price_usd", "primary_genre", "all_genres",
    "languages", "description",
)
MISSING = ("NULL", "null", "")
TYPED_FIELDS = {
    "avg_rating": "double",
    "rating_count": "bigint",
    "price_usd": "decimal(10,2)",
    "released": "timestamp",
    "updated": "timestamp",
}


def clean_fields(raw: DataFrame) -> DataFrame:
    """Turn the missing-value tokens of every text field into null, keeping other text as is."""
    keep = [c for c in raw.columns if c not in LISTING_FIELDS]
    return raw.select(*keep, *[null_tokens(c, MISSING).alias(c) for c in LISTING_FIELDS])


def latest_listing(raw: DataFrame) -> DataFrame:
    """One row per app_id: its latest line (highest landing_file, then line_no)."""
    cleaned = clean_fields(raw).where(F.col("app_id").isNotNull())
    latest = latest_by_key(cleaned, ["app_id"], ["landing_file", "line_no"])
    return latest.select("app_id", "landing_file", "line_no", *[c for c in LISTING_FIELDS if c != "app_id"])


def developer_summary(latest: DataFrame) -> DataFrame:
    """Apps, rated apps, mean rating and total rating count per developer_id."""
    rating = F.col("avg_rating").try_cast("double")
    return latest.groupBy("developer_id").agg(
        F.count(F.lit(1)).alias("apps"),
        F.count(rating).alias("rated_apps"),
        F.avg(rating).alias("mean_rating"),
        F.sum(F.col("rating_count").try_cast("bigint")).alias("ratings"),
    )


def genre_price_describe(latest: DataFrame) -> DataFrame:
    priced = latest.select("primary_genre", F.col("price_usd").try_cast("double").alias("price"))
    return grouped_describe(priced, ["primary_genre"], "price", out_type="double")


def rating_quantiles_approx(latest: DataFrame) -> DataFrame:
    rated = latest.select("primary_genre", F.col("avg_rating").try_cast("double").alias("rating"))
    return approx_quartiles(rated, ["primary_genre"], "rating", out_type="double")


def typed_listing(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed lines, rejected lines with the names of the fields that failed to parse)."""
    cleaned = clean_fields(raw)
    parsed = {name: F.col(name).try_cast(t) for name, t in TYPED_FIELDS.items()}
    typed = cleaned.select(
        "landing_file", "line_no", "app_id", "developer_id", "primary_genre",
        *[expr.alias(name) for name, expr in parsed.items()],
    )
    failed = F.filter(
        F.array(*[F.when(F.col(n).isNotNull() & e.isNull(), F.lit(n)) for n, e in parsed.items()]),
        lambda x: x.isNotNull(),
    )
    rejects = cleaned.select("landing_file", "line_no", "app_id", failed.alias("failed_fields"),
                             *TYPED_FIELDS).where(F.size("failed_fields") > 0)
    return typed, rejects


# --------------------------------------------------------------------------- runners

def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "app_listing_raw")


def app_latest_listing(spark: SparkSession, root: str) -> DataFrame:
    """One row per app_id: its latest line (highest landing_file, then line_no). Reads the tables under
    ``root``."""
    return latest_listing(_raw(spark, root))


def app_developer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Apps, rated apps, mean rating and total rating count per developer_id. Reads the tables under ``root``."""
    return developer_summary(latest_listing(_raw(spark, root)))


def app_genre_price_describe(spark: SparkSession, root: str) -> DataFrame:
    return genre_price_describe(latest_listing(_raw(spark, root)))


def app_rating_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return rating_quantiles_approx(latest_listing(_raw(spark, root)))


def app_listing_typed(spark: SparkSession, root: str) -> DataFrame:
    """(typed lines, rejected lines with the names of the fields that failed to parse). Reads the tables
    under ``root``."""
    typed, rejects = typed_listing(_raw(spark, root))
    write_quarantine(rejects, work_dir(spark, "app_listing_rejects"))
    return typed


# --------------------------------------------------------------------------- SQL statements

_CLEAN_SQL = "WITH cleaned AS (SELECT landing_file, line_no, loaded_at, " + ", ".join(
    f"CASE WHEN {c} IN ('NULL', 'null', '') THEN NULL ELSE {c} END AS {c}" for c in LISTING_FIELDS
) + " FROM app_listing_raw)"
_LATEST_SQL = _CLEAN_SQL + """, latest AS (
  SELECT * EXCLUDE (rn, loaded_at) FROM (
    SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY landing_file DESC, line_no DESC) AS rn
    FROM cleaned WHERE app_id IS NOT NULL) WHERE rn = 1
)"""

APP_LATEST_LISTING_SQL = _LATEST_SQL + " SELECT app_id, landing_file, line_no, " + ", ".join(
    c for c in LISTING_FIELDS if c != "app_id") + " FROM latest"
APP_DEVELOPER_SUMMARY_SQL = _LATEST_SQL + """
SELECT developer_id, count(*) AS apps, count(TRY_CAST(avg_rating AS DOUBLE)) AS rated_apps,
       avg(TRY_CAST(avg_rating AS DOUBLE)) AS mean_rating,
       CAST(sum(TRY_CAST(rating_count AS BIGINT)) AS BIGINT) AS ratings
FROM latest GROUP BY developer_id
"""
APP_GENRE_PRICE_DESCRIBE_SQL = _LATEST_SQL + """, p AS (
  SELECT primary_genre, TRY_CAST(price_usd AS DOUBLE) AS price FROM latest WHERE primary_genre IS NOT NULL
)
SELECT primary_genre, count(price) AS n, avg(price) AS mean, stddev_samp(price) AS std, min(price) AS min,
       quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.75) AS p75,
       max(price) AS max
FROM p GROUP BY primary_genre
"""
APP_LISTING_TYPED_SQL = _CLEAN_SQL + """
SELECT landing_file, line_no, app_id, developer_id, primary_genre,
       TRY_CAST(avg_rating AS DOUBLE) AS avg_rating, TRY_CAST(rating_count AS BIGINT) AS rating_count,
       TRY_CAST(price_usd AS DECIMAL(10,2)) AS price_usd, TRY_CAST(released AS TIMESTAMPTZ) AS released,
       TRY_CAST(updated AS TIMESTAMPTZ) AS updated
FROM cleaned
"""

REPORT_SQL = {
    "app_latest_listing": APP_LATEST_LISTING_SQL,
    "app_developer_summary": APP_DEVELOPER_SUMMARY_SQL,
    "app_genre_price_describe": APP_GENRE_PRICE_DESCRIBE_SQL,
    "app_listing_typed": APP_LISTING_TYPED_SQL,
}


def relisted_apps(raw: DataFrame) -> DataFrame:
    """Apps listed in more than one landing file: first and latest file, and the rating and
    rating count of the first and of the latest line (by landing_file, then line_no)."""
    cleaned = clean_fields(raw).where(F.col("app_id").isNotNull())
    order = F.struct("landing_file", "line_no")
    return cleaned.groupBy("app_id").agg(
        F.count_distinct("landing_file").alias("files"),
        F.min("landing_file").alias("first_file"),
        F.max("landing_file").alias("last_file"),
        F.min_by(F.col("avg_rating").try_cast("double"), order).alias("first_rating"),
        F.max_by(F.col("avg_rating").try_cast("double"), order).alias("last_rating"),
        F.min_by(F.col("rating_count").try_cast("bigint"), order).alias("first_rating_count"),
        F.max_by(F.col("rating_count").try_cast("bigint"), order).alias("last_rating_count"),
    ).where(F.col("files") > 1)


def app_relisted_apps(spark: SparkSession, root: str) -> DataFrame:
    """Apps listed in more than one landing file: first and latest file, and the rating and rating count of
    the first and of the latest line (by landing_file, then line_no). Reads the tables under ``root``."""
    return relisted_apps(_raw(spark, root))


APP_RELISTED_APPS_SQL = _CLEAN_SQL + """
SELECT app_id, count(DISTINCT landing_file) AS files, min(landing_file) AS first_file,
       max(landing_file) AS last_file,
       arg_min_null(TRY_CAST(avg_rating AS DOUBLE), (landing_file, line_no)) AS first_rating,
       arg_max_null(TRY_CAST(avg_rating AS DOUBLE), (landing_file, line_no)) AS last_rating,
       arg_min_null(TRY_CAST(rating_count AS BIGINT), (landing_file, line_no)) AS first_rating_count,
       arg_max_null(TRY_CAST(rating_count AS BIGINT), (landing_file, line_no)) AS last_rating_count
FROM cleaned WHERE app_id IS NOT NULL GROUP BY app_id HAVING count(DISTINCT landing_file) > 1
"""
REPORT_SQL["app_relisted_apps"] = APP_RELISTED_APPS_SQL


def listing_history(raw: DataFrame) -> DataFrame:
    """Every version of each app's listing with the time span in which it was valid.

    An app's lines count in file and line order.  A line whose fields equal those of the line
    before adds nothing; any difference, a return to earlier values included, starts a version
    that is valid until the next one.  Lines without an app id are left out.
    """
    fields = [name for name in LISTING_FIELDS if name != "app_id"]
    order = Window.partitionBy("app_id").orderBy("landing_file", "line_no")
    lines = clean_fields(raw).where("app_id is not null").withColumn("fields", F.struct(*fields))
    # All three windows share one shuffle and one sort.
    changed = lines.withColumn("before", F.lag("fields").over(order)).where(~F.col("fields").eqNullSafe(F.col("before")))
    return changed.select("app_id", F.row_number().over(order).alias("version"), "landing_file", "line_no",
                          F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(order).alias("valid_to"), *fields)


def app_listing_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions of each app's listing, to see what it said at any time."""
    return listing_history(_raw(spark, root))


_OTHER_FIELDS = ", ".join(name for name in LISTING_FIELDS if name != "app_id")
APP_LISTING_HISTORY_SQL = _CLEAN_SQL + f"""
SELECT app_id, row_number() OVER app AS version, landing_file, line_no, loaded_at AS valid_from,
       lead(loaded_at) OVER app AS valid_to, {_OTHER_FIELDS}
FROM (
  SELECT *, row({_OTHER_FIELDS})::VARCHAR AS line, lag(row({_OTHER_FIELDS})::VARCHAR) OVER app AS before
  FROM cleaned WHERE app_id IS NOT NULL WINDOW app AS (PARTITION BY app_id ORDER BY landing_file, line_no))
WHERE before IS NULL OR line <> before
WINDOW app AS (PARTITION BY app_id ORDER BY landing_file, line_no)
"""
REPORT_SQL["app_listing_history"] = APP_LISTING_HISTORY_SQL


KEYWORDS = 20


def genre_keywords(latest: DataFrame, k: int = KEYWORDS) -> DataFrame:
    """The ``k`` description words per genre whose share of apps most exceeds that of all other genres.

    A word is a letter with the letters and combining marks behind it, in lower case, and counts
    once per app.  Shares are compared as whole numbers, so equal ones tie exactly and the word decides.
    """
    described = latest.where("primary_genre is not null and description is not null").select("primary_genre", "description")
    words = F.transform(F.regexp_extract_all("description", F.lit(r"\p{L}[\p{L}\p{M}]*+"), F.lit(0)), F.lower)
    counts = described.select("primary_genre", F.explode(F.array_distinct(words)).alias("word")).groupBy("primary_genre", "word").agg(F.count("*").alias("apps"))
    sizes = described.groupBy("primary_genre").agg(F.count("*").alias("size"))
    # One row per genre, so a window over all of them stays small.
    sizes = sizes.withColumn("total", F.sum("size").over(Window.partitionBy()))
    spread = counts.groupBy("word").agg(F.sum("apps").alias("with_word"))
    rated = counts.join(spread, "word").join(sizes, "primary_genre")
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    # share - other_share, times the sizes of the genre and of all others, which are the same for all its words.
    lead = F.when(F.col("size") == F.col("total"), exact("apps")).otherwise(exact("apps") * exact("total") - exact("with_word") * exact("size"))
    order = Window.partitionBy("primary_genre").orderBy(F.desc("lead"), "word")
    return (rated.withColumn("lead", lead).where("lead > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("primary_genre", "rank", "word", "apps", (F.col("apps") / F.col("size")).alias("share"),
                    F.coalesce(F.try_divide(F.col("with_word") - F.col("apps"), F.col("total") - F.col("size")), F.lit(0.0)).alias("other_share")))


def app_genre_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Words that set the apps of a genre apart, for search terms and labels."""
    return genre_keywords(latest_listing(_raw(spark, root)))


APP_GENRE_KEYWORDS_SQL = _LATEST_SQL + """,
app AS (SELECT app_id, primary_genre, description FROM latest WHERE primary_genre IS NOT NULL AND description IS NOT NULL),
word AS (SELECT DISTINCT app_id, primary_genre, lower(unnest(regexp_extract_all(description, '\\p{L}[\\p{L}\\p{M}]*'))) AS word FROM app),
size AS (SELECT primary_genre, count(*) AS size, (SELECT count(*) FROM app) AS total FROM app GROUP BY primary_genre),
counted AS (SELECT primary_genre, word, count(*) AS apps, sum(count(*)) OVER (PARTITION BY word) AS with_word FROM word GROUP BY primary_genre, word),
rated AS (SELECT *, CASE WHEN size = total THEN apps ELSE apps * total - with_word * size END AS lead FROM counted JOIN size USING (primary_genre))
SELECT primary_genre, row_number() OVER (PARTITION BY primary_genre ORDER BY lead DESC, word) AS rank, word, apps, apps / size AS share,
       coalesce((with_word - apps) / nullif(total - size, 0), 0) AS other_share
FROM rated WHERE lead > 0 QUALIFY rank <= 20
"""
REPORT_SQL["app_genre_keywords"] = APP_GENRE_KEYWORDS_SQL

"""Rich-list cleaning: parse net worth, normalise nationalities, join the country list and
append an archived partition unparsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import extract_leading_amount, recode_else_keep
from quarry.sources.files import read_csv_typed, read_partition
from quarry.sources.sinks import write_csv, write_quarantine

PEOPLE_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("net_worth", T.StringType()), T.StructField("bday", T.StringType()),
    T.StructField("age", T.IntegerType()), T.StructField("nationality", T.StringType()),
])
COUNTRY_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()), T.StructField("num_billionares", T.StringType()),
    T.StructField("billionaire_per_million", T.StringType()),
])
# Nationality aliases and the country names they stand for.
NATIONALITY_ALIASES = {"United States of America": "United States", "French": "France", "England": "United Kingdom"}
MIN_WORTH = 60


def clean_people(people: DataFrame, countries: DataFrame, min_worth: int = MIN_WORTH) -> DataFrame:
    """People worth more than ``min_worth`` (whole number after '$') with a known age whose
    normalised nationality is a listed country; net_worth becomes the number's text."""
    amount = extract_leading_amount("net_worth")
    listed = countries.select(F.col("country").alias("nationality")).where(F.col("nationality").isNotNull())
    kept = (people.withColumn("__amount", amount)
            .where((F.col("__amount") > min_worth) & F.col("age").isNotNull())
            .withColumn("nationality", recode_else_keep("nationality", NATIONALITY_ALIASES)))
    return kept.join(listed, "nationality", "left_semi").select(
        "rank", "name", F.col("__amount").cast("string").alias("net_worth"), "bday", "age", "nationality")


def archive_partition(spark: SparkSession, archive: str, nationality: str = "Russia") -> DataFrame:
    """Rows of one nationality partition of the archive; other partitions are not read."""
    return read_partition(spark, archive, PEOPLE_SCHEMA, "nationality", nationality).select(
        *PEOPLE_SCHEMA.fieldNames())


def clean_join_union(spark: SparkSession, people_csv: str, countries_csv: str, archive: str, out: str,
                     nationality: str = "Russia", quarantine: str | None = None) -> DataFrame:
    """The rich-list job: read both CSVs with declared schemas, clean and join, append the
    archived partition unparsed (duplicates kept), write headed CSV and return the rows.

    Malformed lines of either file are appended to ``quarantine`` when given."""
    people, bad_people = read_csv_typed(spark, people_csv, PEOPLE_SCHEMA)
    countries, bad_countries = read_csv_typed(spark, countries_csv, COUNTRY_SCHEMA)
    if quarantine:
        write_quarantine(bad_people.unionByName(bad_countries), quarantine)
    result = clean_people(people, countries).unionByName(archive_partition(spark, archive, nationality))
    write_csv(result, out)
    return result

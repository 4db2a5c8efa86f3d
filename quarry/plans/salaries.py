"""Salary-survey reports: titles, rankings, best-paid rows per level and a CSV round trip.

Input columns: id, experience_level, job_title, salary (local currency), salary_in_usd and
employee_residence.  ``measure`` selects which salary column "best paid" refers to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import recode_else_null
from quarry.operators.relational import keep_group_max, top_row_per_group
from quarry.sources.files import read_csv_typed
from quarry.sources.sinks import write_csv, write_quarantine

SALARY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("experience_level", T.StringType()),
    T.StructField("job_title", T.StringType()), T.StructField("salary", T.LongType()),
    T.StructField("salary_in_usd", T.LongType()), T.StructField("employee_residence", T.StringType()),
])
# Experience levels that get a readable label; every other level is nulled.
LEVEL_LABELS = {"MI": "middle", "SE": "senior"}


def job_titles(df: DataFrame) -> DataFrame:
    return df.select("job_title").distinct()


def title_ranking(df: DataFrame) -> DataFrame:
    """USD mean, min and max per title, numbered from 1 by mean descending (nulls last).

    The numbering window runs over the aggregated titles only (one row per title).
    """
    per_title = df.groupBy("job_title").agg(
        F.avg("salary_in_usd").cast("double").alias("avg_salary"),
        F.min("salary_in_usd").alias("min_salary"), F.max("salary_in_usd").alias("max_salary"))
    w = Window.orderBy(F.col("avg_salary").desc_nulls_last(), F.col("job_title").asc_nulls_last())
    return per_title.select(F.row_number().over(w).cast("int").alias("row_id"), "job_title", "avg_salary",
                            "min_salary", "max_salary")


def top_per_level(df: DataFrame) -> DataFrame:
    """The whole row with the highest USD salary per level (ties by id), salary renamed."""
    top = top_row_per_group(df, ["experience_level"], [F.col("salary_in_usd").desc_nulls_last(), F.asc("id")],
                            rank_col="rank")
    return top.select("id", "experience_level", "job_title", F.col("salary").alias("biggest_salary"),
                      "salary_in_usd", "employee_residence", F.col("rank").cast("int"))


def best_with_ties(df: DataFrame, measure: str = "salary") -> DataFrame:
    """Every row at its level's maximum ``measure``, ties kept."""
    known = df.where(F.col("experience_level").isNotNull() & F.col(measure).isNotNull())
    best = keep_group_max(known, ["experience_level"], measure)
    return best.select("id", "experience_level", F.col(measure).alias("biggest_salary"), "employee_residence")


def best_labelled(df: DataFrame, measure: str = "salary") -> DataFrame:
    """One best row per level (smallest id), MI/SE relabelled, other levels nulled, id dropped."""
    one = top_row_per_group(best_with_ties(df, measure), ["experience_level"], ["id"])
    return one.select(recode_else_null("experience_level", LEVEL_LABELS).alias("experience_level"),
                      "biggest_salary", "employee_residence")


def best_rejoined(df: DataFrame, path: str, measure: str = "salary") -> DataFrame:
    """Write the labelled best rows as headed CSV, read them back as text, drop unlabelled
    rows, and join every salary row with the same salary (as integers) and residence."""
    write_csv(best_labelled(df, measure), path)
    back = df.sparkSession.read.option("header", True).csv(path)
    labelled = back.where(F.col("experience_level").isNotNull() & (F.col("experience_level") != "")).select(
        F.col("experience_level").alias("level_label"),
        F.col("biggest_salary").try_cast("bigint").alias("biggest_salary"),
        F.col("employee_residence").alias("__residence"))
    joined = df.join(F.broadcast(labelled), (df["salary"] == labelled["biggest_salary"])
                     & (df["employee_residence"] == labelled["__residence"]))
    return joined.select(*[df[c] for c in SALARY_SCHEMA.fieldNames()], "level_label", "biggest_salary")


def overall_max(rejoined: DataFrame) -> DataFrame:
    return rejoined.agg(F.max("salary").alias("biggest_salary"))


def load_typed(spark: SparkSession, path: str, quarantine: str) -> tuple[DataFrame, int]:
    """Read the headed salary CSV with its declared schema; malformed lines are quarantined."""
    good, bad = read_csv_typed(spark, path, SALARY_SCHEMA)
    return good, write_quarantine(bad, quarantine)

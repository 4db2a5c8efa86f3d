"""Census-extract reports: counts, shares, age statistics and age-group labels.

Every report is one or two aggregations over the person table with map-side partial
aggregation; no report collects rows of a group.  "High earner" means salary exactly '>50K'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import bin_right_closed
from quarry.operators.relational import conditional_share, filter_groups, value_counts
from quarry.operators.stats import approx_quartiles, grouped_describe
from quarry.tables import read_table

HIGH = ">50K"
# Education levels below a degree, as listed in the census questions.
NON_DEGREE_LEVELS = ("Some-college", "11th", "HS-grad", "9th", "7th-8th", "12th", "1st-4th", "10th", "5th-6th",
                     "Preschool")
# Age bins: young (16, 35], adult (35, 70], retiree (70, 100], with 16 itself counted as young.
AGE_EDGES = (16, 35, 70, 100)
AGE_LABELS = ("young", "adult", "retiree")


def _is_high() -> F.Column:
    return F.col("salary") == F.lit(HIGH)


def sex_counts(df: DataFrame) -> DataFrame:
    """People per non-null sex, most frequent first."""
    return value_counts(df, "sex").orderBy(F.desc("n"), F.asc("sex"))


def mean_male_age(df: DataFrame) -> DataFrame:
    """Mean age of rows whose sex is exactly Male (null when none)."""
    return df.where(F.col("sex") == "Male").agg(F.avg("age").cast("double").alias("mean_age"))


def country_share(df: DataFrame, country: str = "United-States") -> DataFrame:
    """Share of all rows whose native country equals ``country`` (nulls count in the denominator)."""
    return df.agg(conditional_share(F.col("native_country") == F.lit(country)).alias("share"))


def age_by_salary(df: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of age per salary band."""
    return df.where(F.col("salary").isNotNull()).groupBy("salary").agg(
        F.avg("age").cast("double").alias("mean_age"), F.stddev_samp("age").alias("std_age"))


def high_no_degree(df: DataFrame, levels=NON_DEGREE_LEVELS) -> DataFrame:
    """Number of high earners whose education is one of the listed non-degree levels."""
    return df.agg(F.count_if(_is_high() & F.col("education").isin(list(levels))).alias("n"))


def age_describe(df: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of age per race and sex."""
    return grouped_describe(df, ["race", "sex"], "age", out_type="int")


def group_max_age(df: DataFrame, race: str = "Asian-Pac-Islander", sex: str = "Male") -> DataFrame:
    """Greatest age among rows of one race and sex (null when none)."""
    return df.where((F.col("race") == race) & (F.col("sex") == sex)).agg(F.max("age").alias("max_age"))


def married_share(df: DataFrame) -> DataFrame:
    """High-earner share of married men and of other men, and which is strictly higher.

    Both shares come from one aggregate row; the married group is higher only when its
    share is strictly greater, so a tie (or an absent married group) favours the others.
    """
    married = F.coalesce(F.col("marital_status").startswith("Married"), F.lit(False))
    men = df.where(F.col("sex") == "Male")
    s = men.agg(
        F.count_if(married).alias("m_n"), F.count_if(married & _is_high()).alias("m_hi"),
        F.count_if(~married).alias("u_n"), F.count_if(~married & _is_high()).alias("u_hi"))
    m_share = F.try_divide(F.col("m_hi").cast("double"), F.col("m_n").cast("double"))
    u_share = F.try_divide(F.col("u_hi").cast("double"), F.col("u_n").cast("double"))
    married_higher = F.when(F.col("u_n") == 0, F.lit(True)).when(F.col("m_n") == 0, F.lit(False)).otherwise(
        m_share > u_share)
    rows = F.array(
        F.struct(F.lit(True).alias("married"), m_share.alias("share"), married_higher.alias("is_higher"),
                 F.col("m_n").alias("n")),
        F.struct(F.lit(False).alias("married"), u_share.alias("share"), (~married_higher).alias("is_higher"),
                 F.col("u_n").alias("n")),
    )
    return s.select(F.explode(rows).alias("r")).where(F.col("r.n") > 0).select("r.married", "r.share", "r.is_higher")


def max_hours(df: DataFrame) -> DataFrame:
    """Longest week, how many work it and their high-earner share (one row, all null if no hours)."""
    weeks = (df.where(F.col("hours_per_week").isNotNull()).groupBy(F.col("hours_per_week").alias("max_hours"))
             .agg(F.count(F.lit(1)).alias("n"), conditional_share(_is_high()).alias("share")))
    return weeks.agg(F.max(F.struct("max_hours", "n", "share")).alias("longest")).select("longest.*")


def hours_by_country(df: DataFrame) -> DataFrame:
    """Mean weekly hours per native country and salary band."""
    return df.where(F.col("native_country").isNotNull() & F.col("salary").isNotNull()).groupBy(
        "native_country", "salary").agg(F.avg("hours_per_week").cast("double").alias("avg_hours"))


def age_group() -> F.Column:
    """The age-group label of a row (right-closed bins, 16 counted as young)."""
    return bin_right_closed("age", AGE_EDGES, AGE_LABELS)


def age_groups(df: DataFrame) -> DataFrame:
    """Every row with its age group: young 16-35, adult 36-70, retiree 71-100, else null."""
    return df.withColumn("age_group", age_group())


def high_by_age_group(df: DataFrame) -> DataFrame:
    """High earners per age group; all three groups appear, empty ones with 0."""
    labels = df.sparkSession.createDataFrame([(x, i) for i, x in enumerate(AGE_LABELS)], "age_group string, ord int")
    counts = df.where(_is_high()).select(age_group().alias("age_group")).where(F.col("age_group").isNotNull()).groupBy(
        "age_group").agg(F.count(F.lit(1)).alias("n"))
    return F.broadcast(labels).join(counts, "age_group", "left").select(
        "age_group", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "ord")


def top_age_group(df: DataFrame) -> DataFrame:
    """The group with most high earners; ties go to the earlier group."""
    return high_by_age_group(df).orderBy(F.desc("n"), F.asc("ord")).limit(1).select("age_group", "n")


def occupation_counts(df: DataFrame) -> DataFrame:
    """People per non-null occupation."""
    return value_counts(df, "occupation")


def _young_and_busy() -> Column:
    """Aggregate: mean age of at most 40, and everyone works more than 5 hours (null fails)."""
    return (F.avg("age") <= 40) & F.bool_and(F.coalesce(F.col("hours_per_week") > 5, F.lit(False)))


def filtered_occupations(df: DataFrame) -> DataFrame:
    """Occupations with mean age <= 40 where everyone works more than 5 hours (null fails)."""
    # Group size and both pass conditions come from one aggregate, so no join back is needed.
    known = df.where(F.col("occupation").isNotNull())
    return known.groupBy("occupation").agg(F.count(F.lit(1)).alias("n"), _young_and_busy().alias("__pass")).where(
        F.col("__pass")).select("occupation", "n")


def filtered_people(df: DataFrame) -> DataFrame:
    """All people, unchanged, of the occupations that :func:`filtered_occupations` lists."""
    return filter_groups(df, ["occupation"], _young_and_busy()).select(*df.columns)


def age_percentiles_approx(df: DataFrame) -> DataFrame:
    """Exact count and approximate age quartiles per education level."""
    return approx_quartiles(df, ["education"], "age", out_type="int")


# --------------------------------------------------------------------------- SQL statements

CENSUS_SEX_COUNTS_SQL = """
SELECT sex, count(*) AS n FROM census_person WHERE sex IS NOT NULL GROUP BY sex ORDER BY n DESC, sex
"""
CENSUS_MEAN_MALE_AGE_SQL = "SELECT avg(age) AS mean_age FROM census_person WHERE sex = 'Male'"
CENSUS_COUNTRY_SHARE_SQL = """
SELECT CAST(count(*) FILTER (WHERE native_country = 'United-States') AS DOUBLE) / NULLIF(count(*), 0) AS share
FROM census_person
"""
CENSUS_AGE_BY_SALARY_SQL = """
SELECT salary, avg(age) AS mean_age, stddev_samp(age) AS std_age FROM census_person
WHERE salary IS NOT NULL GROUP BY salary
"""
CENSUS_HIGH_NO_DEGREE_SQL = """
SELECT count(*) AS n FROM census_person WHERE salary = '>50K' AND education IN
('Some-college', '11th', 'HS-grad', '9th', '7th-8th', '12th', '1st-4th', '10th', '5th-6th', 'Preschool')
"""
CENSUS_AGE_DESCRIBE_SQL = """
SELECT race, sex, count(age) AS n, avg(age) AS mean, stddev_samp(age) AS std, min(age) AS min,
       quantile_cont(age, 0.25) AS p25, quantile_cont(age, 0.5) AS p50, quantile_cont(age, 0.75) AS p75,
       max(age) AS max
FROM census_person WHERE race IS NOT NULL AND sex IS NOT NULL GROUP BY race, sex
"""
CENSUS_GROUP_MAX_AGE_SQL = """
SELECT max(age) AS max_age FROM census_person WHERE race = 'Asian-Pac-Islander' AND sex = 'Male'
"""
CENSUS_MARRIED_SHARE_SQL = """
WITH g AS (
  SELECT coalesce(starts_with(marital_status, 'Married'), false) AS married,
         CAST(count(*) FILTER (WHERE salary = '>50K') AS DOUBLE) / count(*) AS share
  FROM census_person WHERE sex = 'Male' GROUP BY 1
)
SELECT g.married, g.share,
  CASE WHEN g.married THEN coalesce(g.share > (SELECT share FROM g WHERE NOT married), true)
       ELSE NOT coalesce((SELECT share FROM g WHERE married) > g.share, false) END AS is_higher
FROM g
"""
CENSUS_MAX_HOURS_SQL = """
WITH m AS (SELECT max(hours_per_week) AS max_hours FROM census_person)
SELECT m.max_hours,
       CASE WHEN m.max_hours IS NOT NULL THEN count(c.person_id) END AS n,
       CAST(count(*) FILTER (WHERE c.salary = '>50K') AS DOUBLE) / NULLIF(count(c.person_id), 0) AS share
FROM m LEFT JOIN census_person c ON c.hours_per_week = m.max_hours
GROUP BY m.max_hours
"""
CENSUS_HOURS_BY_COUNTRY_SQL = """
SELECT native_country, salary, avg(hours_per_week) AS avg_hours FROM census_person
WHERE native_country IS NOT NULL AND salary IS NOT NULL GROUP BY native_country, salary
"""
_AGE_GROUP_SQL = """CASE WHEN age >= 16 AND age <= 35 THEN 'young' WHEN age > 35 AND age <= 70 THEN 'adult'
  WHEN age > 70 AND age <= 100 THEN 'retiree' END"""
CENSUS_AGE_GROUPS_SQL = f"SELECT *, {_AGE_GROUP_SQL} AS age_group FROM census_person"
CENSUS_HIGH_BY_AGE_GROUP_SQL = f"""
WITH labels(age_group, ord) AS (VALUES ('young', 0), ('adult', 1), ('retiree', 2)),
counts AS (SELECT {_AGE_GROUP_SQL} AS age_group, count(*) AS n FROM census_person
           WHERE salary = '>50K' GROUP BY 1)
SELECT l.age_group, coalesce(c.n, 0) AS n FROM labels l LEFT JOIN counts c USING (age_group)
"""
CENSUS_TOP_AGE_GROUP_SQL = f"""
WITH labels(age_group, ord) AS (VALUES ('young', 0), ('adult', 1), ('retiree', 2)),
counts AS (SELECT {_AGE_GROUP_SQL} AS age_group, count(*) AS n FROM census_person
           WHERE salary = '>50K' GROUP BY 1)
SELECT l.age_group, coalesce(c.n, 0) AS n FROM labels l LEFT JOIN counts c USING (age_group)
ORDER BY n DESC, l.ord LIMIT 1
"""
CENSUS_OCCUPATION_COUNTS_SQL = """
SELECT occupation, count(*) AS n FROM census_person WHERE occupation IS NOT NULL GROUP BY occupation
"""
CENSUS_FILTERED_OCCUPATIONS_SQL = """
SELECT occupation, count(*) AS n FROM census_person WHERE occupation IS NOT NULL GROUP BY occupation
HAVING avg(age) <= 40 AND bool_and(coalesce(hours_per_week > 5, false))
"""


# --------------------------------------------------------------------------- runners

def _person(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "census_person")


def census_sex_counts(spark, root):
    """People per non-null sex, most frequent first."""
    return sex_counts(_person(spark, root))


def census_mean_male_age(spark, root):
    """Mean age of rows whose sex is exactly Male (null when none)."""
    return mean_male_age(_person(spark, root))


def census_country_share(spark, root):
    """Share of all rows whose native country equals ``country`` (nulls count in the denominator)."""
    return country_share(_person(spark, root))


def census_age_by_salary(spark, root):
    """Mean and sample standard deviation of age per salary band."""
    return age_by_salary(_person(spark, root))


def census_high_no_degree(spark, root):
    """Number of high earners whose education is one of the listed non-degree levels."""
    return high_no_degree(_person(spark, root))


def census_age_describe(spark, root):
    """Count, mean, sample deviation, min, interpolated quartiles and max of age per race and sex."""
    return age_describe(_person(spark, root))


def census_group_max_age(spark, root):
    """Greatest age among rows of one race and sex (null when none)."""
    return group_max_age(_person(spark, root))


def census_married_share(spark, root):
    """High-earner share of married men and of other men, and which is strictly higher. Reads the tables
    under ``root``."""
    return married_share(_person(spark, root))


def census_max_hours(spark, root):
    """Longest week, how many work it and their high-earner share (one row, all null if no hours). Reads the
    tables under ``root``."""
    return max_hours(_person(spark, root))


def census_hours_by_country(spark, root):
    """Mean weekly hours per native country and salary band."""
    return hours_by_country(_person(spark, root))


def census_age_groups(spark, root):
    """Every row with its age group: young 16-35, adult 36-70, retiree 71-100, else null."""
    return age_groups(_person(spark, root))


def census_high_by_age_group(spark, root):
    """High earners per age group; all three groups appear, empty ones with 0. Reads the tables under ``root``."""
    return high_by_age_group(_person(spark, root)).drop("ord")


def census_top_age_group(spark, root):
    """The group with most high earners; ties go to the earlier group. Reads the tables under ``root``."""
    return top_age_group(_person(spark, root))


def census_occupation_counts(spark, root):
    """People per non-null occupation."""
    return occupation_counts(_person(spark, root))


def census_filtered_occupations(spark, root):
    """Occupations with mean age <= 40 where everyone works more than 5 hours (null fails). Reads the tables
    under ``root``."""
    return filtered_occupations(_person(spark, root))


def census_age_percentiles_approx(spark, root):
    """Exact count and approximate age quartiles per education level."""
    return age_percentiles_approx(_person(spark, root))


REPORT_SQL = {
    "census_sex_counts": CENSUS_SEX_COUNTS_SQL,
    "census_mean_male_age": CENSUS_MEAN_MALE_AGE_SQL,
    "census_country_share": CENSUS_COUNTRY_SHARE_SQL,
    "census_age_by_salary": CENSUS_AGE_BY_SALARY_SQL,
    "census_high_no_degree": CENSUS_HIGH_NO_DEGREE_SQL,
    "census_age_describe": CENSUS_AGE_DESCRIBE_SQL,
    "census_group_max_age": CENSUS_GROUP_MAX_AGE_SQL,
    "census_married_share": CENSUS_MARRIED_SHARE_SQL,
    "census_max_hours": CENSUS_MAX_HOURS_SQL,
    "census_hours_by_country": CENSUS_HOURS_BY_COUNTRY_SQL,
    "census_age_groups": CENSUS_AGE_GROUPS_SQL,
    "census_high_by_age_group": CENSUS_HIGH_BY_AGE_GROUP_SQL,
    "census_top_age_group": CENSUS_TOP_AGE_GROUP_SQL,
    "census_occupation_counts": CENSUS_OCCUPATION_COUNTS_SQL,
    "census_filtered_occupations": CENSUS_FILTERED_OCCUPATIONS_SQL,
}


def education_high_share(df: DataFrame) -> DataFrame:
    """People and high-earner share per education level, with its education_num."""
    return df.where(F.col("education").isNotNull()).groupBy("education").agg(
        F.min("education_num").alias("education_num"),
        F.count(F.lit(1)).alias("n"),
        conditional_share(_is_high()).alias("high_share"),
    )


def census_education_high_share(spark, root):
    """People and high-earner share per education level, with its education_num. Reads the tables under
    ``root``."""
    return education_high_share(_person(spark, root))


CENSUS_EDUCATION_HIGH_SHARE_SQL = """
SELECT education, min(education_num) AS education_num, count(*) AS n,
       CAST(count(*) FILTER (WHERE salary = '>50K') AS DOUBLE) / count(*) AS high_share
FROM census_person WHERE education IS NOT NULL GROUP BY education
"""
REPORT_SQL["census_education_high_share"] = CENSUS_EDUCATION_HIGH_SHARE_SQL


def census_filtered_people(spark, root):
    """Everyone in occupations with a mean age of at most 40 where all work more than 5 hours a week."""
    return filtered_people(_person(spark, root))


CENSUS_FILTERED_PEOPLE_SQL = """
SELECT * FROM census_person WHERE occupation IN (
  SELECT occupation FROM census_person GROUP BY occupation
  HAVING avg(age) <= 40 AND bool_and(coalesce(hours_per_week > 5, false)))
"""
REPORT_SQL["census_filtered_people"] = CENSUS_FILTERED_PEOPLE_SQL


CUBE_TRAITS = ("sex", "race", "education", "occupation", "native_country")


def income_cube(df: DataFrame, traits=CUBE_TRAITS) -> DataFrame:
    """People, high earners, mean age and mean hours for every combination of ``traits``, with all subtotals.

    ``grouped_by`` names the traits of a row's group, so a subtotal differs from people whose trait is
    unknown.  People are summed per full combination first; only those sums are grouped again.
    """
    finest = df.groupBy(*traits).agg(
        F.count("*").alias("people"), F.count_if(_is_high()).alias("high"), F.sum("age").alias("age"), F.count("age").alias("ages"),
        F.sum("hours_per_week").alias("hours"), F.count("hours_per_week").alias("weeks"))
    total = finest.cube(*traits).agg(*(F.sum(name).alias(name) for name in ("people", "high", "age", "ages", "hours", "weeks")),
                                     F.concat_ws(",", *(F.when(F.grouping(name) == 0, F.lit(name)) for name in traits)).alias("grouped_by"))
    mean = lambda amount, n: F.try_divide(F.col(amount).cast("double"), F.col(n))
    # Without people there is no group, not even the one of everybody.
    return total.where("people > 0").select("grouped_by", *traits, "people", "high", mean("high", "people").alias("high_share"),
                                            mean("age", "ages").alias("mean_age"), mean("hours", "weeks").alias("mean_hours"))


def census_income_cube(spark, root):
    """One table for an income dashboard: every combination of five traits, with all subtotals."""
    return income_cube(_person(spark, root))


CENSUS_INCOME_CUBE_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(sex) = 0 THEN 'sex' END, CASE WHEN grouping(race) = 0 THEN 'race' END,
                 CASE WHEN grouping(education) = 0 THEN 'education' END, CASE WHEN grouping(occupation) = 0 THEN 'occupation' END,
                 CASE WHEN grouping(native_country) = 0 THEN 'native_country' END) AS grouped_by,
       sex, race, education, occupation, native_country, count(*) AS people, count(*) FILTER (salary = '>50K') AS high,
       count(*) FILTER (salary = '>50K') / count(*) AS high_share, avg(age) AS mean_age, avg(hours_per_week) AS mean_hours
FROM census_person GROUP BY CUBE (sex, race, education, occupation, native_country) HAVING count(*) > 0
"""
REPORT_SQL["census_income_cube"] = CENSUS_INCOME_CUBE_SQL

"""Column expressions on small hand-built rows, edge values included."""

import datetime as dt

from pyspark.sql import functions as F

from quarry.functions import (
    bin_right_closed, classify_first_match, extract_leading_amount, null_tokens, recode_else_keep,
    recode_else_null, truncated_mod, utc_month_start, whole_hours_between, whole_years_between,
)

UTC = dt.timezone.utc


def test_right_closed_bins_include_lowest_edge(spark):
    ages = [15, 16, 35, 36, 70, 71, 100, 101, None]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r[0] for r in df.select(bin_right_closed("age", (16, 35, 70, 100), ("young", "adult", "retiree"))).collect()]
    assert got == [None, "young", "young", "adult", "adult", "retiree", "retiree", None, None]


def test_whole_years_count_complete_years_and_leap_days(spark):
    rows = [
        (dt.datetime(2000, 2, 29, tzinfo=UTC), dt.datetime(2001, 2, 28, tzinfo=UTC), 0),
        (dt.datetime(2000, 2, 29, tzinfo=UTC), dt.datetime(2001, 3, 1, tzinfo=UTC), 1),
        (dt.datetime(2000, 2, 29, tzinfo=UTC), dt.datetime(2004, 2, 29, tzinfo=UTC), 4),
        (dt.datetime(1990, 5, 10, tzinfo=UTC), dt.datetime(2026, 1, 1, tzinfo=UTC), 35),
        (dt.datetime(1990, 5, 10, 12, tzinfo=UTC), dt.datetime(2000, 5, 10, 11, tzinfo=UTC), 9),
    ]
    df = spark.createDataFrame(rows, "a timestamp, b timestamp, want long")
    for r in df.select(whole_years_between("a", "b").alias("y"), "want").collect():
        assert r["y"] == r["want"]


def test_whole_hours_truncate_toward_zero(spark):
    base = dt.datetime(2024, 1, 1, 10, tzinfo=UTC)
    rows = [
        (base, base + dt.timedelta(minutes=59), 0),
        (base, base + dt.timedelta(hours=2, minutes=59, seconds=59, microseconds=900000), 2),
        (base, base - dt.timedelta(minutes=30), 0),
        (base, base - dt.timedelta(hours=1, minutes=1), -1),
        (base, None, None),
    ]
    df = spark.createDataFrame(rows, "a timestamp, b timestamp, want long")
    for r in df.select(whole_hours_between("a", "b").alias("h"), "want").collect():
        assert r["h"] == r["want"]


def test_month_start_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 23, 30, tzinfo=UTC),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_month_start("t")).first()[0] == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_leading_amount_drops_fraction_and_rejects_text(spark):
    vals = ["$23.4 Billion", "$70 Billion", "unknown", "$ 5", "", None, "$60", "$3000000000"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    assert [r[0] for r in df.select(extract_leading_amount("v")).collect()] == [23, 70, None, None, None, None, 60, 3000000000]


def test_null_tokens_keep_other_text_byte_for_byte(spark):
    vals = ["NULL", "null", "", " null", "Null", " x ", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    assert [r[0] for r in df.select(null_tokens("v")).collect()] == [None, None, None, " null", "Null", " x ", None]


def test_recode_else_null_and_else_keep(spark):
    df = spark.createDataFrame([("MI",), ("SE",), ("EX",), (None,)], "v string")
    got = df.select(recode_else_null("v", {"MI": "middle", "SE": "senior"}).alias("a"),
                    recode_else_keep("v", {"MI": "middle"}).alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [("middle", "middle"), ("senior", "SE"), (None, "EX"), (None, None)]


def test_first_matching_rule_wins(spark):
    df = spark.createDataFrame([("Ab-c",), ("abc",), ("x-y",), ("Éa",), ("Åb-",)], "city string")
    label = classify_first_match([(F.upper("city").startswith("A"), "A"), (F.col("city").contains("-"), "H")])
    assert [r[0] for r in df.select(label).collect()] == ["A", "A", "H", None, "H"]


def test_truncated_mod_keeps_dividend_sign(spark):
    df = spark.createDataFrame([(17.9,), (-17.2,), (-0.5,), (9.0,)], "v double")
    assert [r[0] for r in df.select(truncated_mod("v", 10)).collect()] == [7, -8, -1, 9]


def test_a_birthday_still_to_come_is_no_year_away(spark):
    df = spark.sql("SELECT timestamp'2024-03-01 00:00:00Z' AS a, timestamp'2024-01-01 00:00:00Z' AS b")
    assert tuple(df.select(whole_years_between("a", "b"), whole_years_between("b", "a")).first()) == (0, 0)


def test_whole_years_match_calendar_arithmetic(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    moments = st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 12, 31))

    def complete_years(a, b):
        if b < a:
            return -complete_years(b, a)
        years = b.year - a.year
        if (b.month, b.day, b.time()) < (a.month, a.day, a.time()):
            years -= 1
        return years

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.tuples(moments, moments), min_size=50, max_size=200))
    def check(pairs):
        rows = [(a.replace(tzinfo=UTC), b.replace(tzinfo=UTC)) for a, b in pairs]
        df = spark.createDataFrame(rows, "a timestamp, b timestamp")
        got = [r[0] for r in df.select(whole_years_between("a", "b")).collect()]
        assert got == [complete_years(a, b) for a, b in pairs]

    check()

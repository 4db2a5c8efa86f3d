"""Versions of app listings on made-up lines."""

import datetime as dt

from quarry.plans.apps import LISTING_FIELDS, latest_listing, listing_history


def test_versions_follow_changes_between_lines(spark):
    day = lambda n: dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)
    #        file, line, app, title, note
    lines = [(1, 2, "a", "One", None), (1, 3, "a", "One", "NULL"), (2, 2, "a", "Two", ""), (2, 5, "a", "One", "x"), (3, 2, "a", "One", "x"),
             (10, 2, "a", "One", None), (1, 4, "A", "One", None), (1, 5, "null", "lost", None), (1, 6, None, "lost", None)]
    rows = [(file, line, day(file), app, title, *[None] * 13, note) for file, line, app, title, note in lines]
    raw = spark.createDataFrame(rows, "landing_file long, line_no long, loaded_at timestamp, " + ", ".join(f"{f} string" for f in LISTING_FIELDS))
    found = listing_history(raw)
    utc = lambda at: at and at.astimezone(dt.timezone.utc)
    assert {(r.app_id, r.version, r.landing_file, r.line_no, utc(r.valid_from), utc(r.valid_to), r.title, r.description) for r in found.collect()} == {
        ("a", 1, 1, 2, day(1), day(2), "One", None), ("a", 2, 2, 2, day(2), day(2), "Two", None), ("a", 3, 2, 5, day(2), day(10), "One", "x"),
        ("a", 4, 10, 2, day(10), None, "One", None), ("A", 1, 1, 4, day(1), None, "One", None)}
    last = found.where("valid_to is null").select(*LISTING_FIELDS)
    assert last.exceptAll(latest_listing(raw).select(*LISTING_FIELDS)).count() == 0

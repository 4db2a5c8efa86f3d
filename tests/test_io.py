"""Readers, writers, snapshots and incremental jobs on small files written by the tests."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.plans import dorm
from quarry.sources.files import normalize_csv, read_csv_text, read_csv_typed, read_number_lines, read_partition
from quarry.sources.sinks import publish_snapshot, read_snapshot, write_json_records, write_quarantine, write_xml
from quarry.streaming.layers import run_layers
from quarry.streaming.running import running_totals
from quarry.streaming.upserts import stream_upserts

FIELDS = ["id", "title", "note"]


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_typed_csv_quarantines_malformed_lines(spark, tmp_path):
    _write(str(tmp_path / "in" / "a.csv"), "id,age,name\n1,30,ann\n2,not-a-number,bob\n3,,\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("age", T.IntegerType()),
                           T.StructField("name", T.StringType())])
    good, bad = read_csv_typed(spark, str(tmp_path / "in"), schema)
    assert sorted(map(tuple, good.collect())) == [(1, 30, "ann"), (3, None, None)]
    assert bad.count() == 1


@pytest.mark.parametrize("multi_line", [False, True])
def test_typed_csv_quarantines_short_and_long_lines(spark, tmp_path, multi_line):
    _write(str(tmp_path / "in" / "a.csv"), "id,age,name\n1,30,ann\n2,31\n3,32,cy,more\nx,33,di\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("age", T.IntegerType()),
                           T.StructField("name", T.StringType())])
    good, bad = read_csv_typed(spark, str(tmp_path / "in"), schema, multi_line=multi_line)
    assert good.count() == 1 and [r.name for r in good.select("name").collect()] == ["ann"]
    assert sorted((r.line, r.failed_fields) for r in bad.collect()) == [("2,31", []), ("3,32,cy,more", []), ("x,33,di", ["id"])]
    # Each run reports its own rejects, whatever the table already holds.
    assert [write_quarantine(bad, str(tmp_path / "bad")) for _ in range(2)] == [3, 3]
    assert write_quarantine(bad.limit(0), str(tmp_path / "bad")) == 0


def test_number_lines_with_a_special_separator(spark, tmp_path):
    _write(str(tmp_path / "in" / "a.txt"), "7 | 1.5|2\n")
    assert sorted(map(tuple, read_number_lines(spark, str(tmp_path / "in"), "|").collect())) == [(7, 0, 1.5), (7, 1, 2.0)]


def test_layers_run_before_the_first_file_lands(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "layers")
    os.makedirs(landing)
    assert run_layers(spark, landing, root, FIELDS).count() == 0
    _write(f"{landing}/f1.csv", "id,title,note\n1,a,b\n")
    assert list(map(tuple, run_layers(spark, landing, root, FIELDS).collect())) == [("1", "a", "b")]


def test_a_new_checkpoint_keeps_every_row(spark, tmp_path):
    src, store = str(tmp_path / "src"), str(tmp_path / "store")
    schema = dorm.STUDENT_LOAD_SCHEMA
    for batch, name in ((1, "old"), (2, "new")):
        spark.createDataFrame([(batch, 0, 1, name, None, None, None), (batch, 1, None, "no id", None, None, None)], schema
                              ).write.mode("append").parquet(src)
        snap = stream_upserts(spark, src, schema, store, str(tmp_path / f"upserts{batch}"), ["id"], dorm.SEQUENCE,
                              quarantine=str(tmp_path / "rejects"))
        rows = spark.readStream.schema(schema).parquet(src)
        total = running_totals(spark, rows, ["id"], {"n": F.sum("batch_no")}, str(tmp_path / f"sums{batch}"), str(tmp_path / "sums"))
        assert [r.name for r in snap.collect()] == [name]
    assert dict(total.collect()) == {1: 3, None: 3}
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == 3


def test_a_second_dormitory_run_updates_the_first(spark, tmp_path):
    store, out = str(tmp_path / "store"), str(tmp_path / "out")
    for run, name in enumerate(["Red", "Green", "Green"]):
        _write(str(tmp_path / f"rooms{run}" / "rooms.json"), '[{"id": 2, "name": "%s"}]' % name)
        _write(str(tmp_path / f"students{run}" / "students.json"), '[{"id": 1, "name": "made up", "room": 2}]')
        dorm.load_and_export(spark, str(tmp_path / f"rooms{run}"), str(tmp_path / f"students{run}"), store, out, arrays=True)
        assert [r.name for r in read_snapshot(spark, f"{store}/rooms").collect()] == [name]


def test_text_csv_keeps_quoted_fields_and_nulls_tokens(spark, tmp_path):
    # Made-up listing lines with doubled quotes, an embedded line break and missing-value tokens.
    _write(str(tmp_path / "in" / "a.csv"),
           'id,title,note\n1,"Say ""hi"", now"," two\nlines "\n2,NULL,null\n3,,plain\n')
    rows = sorted(map(tuple, read_csv_text(spark, str(tmp_path / "in"), FIELDS).collect()))
    assert rows == [("1", 'Say "hi", now', " two\nlines "), ("2", None, None), ("3", None, "plain")]
    back = sorted(map(tuple, normalize_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"), FIELDS).collect()))
    assert back == [("1", 'Say "hi", now', " two\nlines "), ("2", "NULL", "null"), ("3", None, "plain")]


def test_json_export_keeps_nulls_and_xml_is_written(spark, tmp_path):
    df = spark.createDataFrame([("a", 1), (None, 2)], "name string, n int")
    write_json_records(df, str(tmp_path / "j"))
    lines = [json.loads(x) for p in (tmp_path / "j").glob("*.json") for x in p.read_text().splitlines()]
    assert {"name": None, "n": 2} in lines
    write_xml(df, str(tmp_path / "x"))
    back = spark.read.format("xml").option("rowTag", "row").load(str(tmp_path / "x"))
    assert back.count() == 2


def test_snapshots_publish_new_versions_only(spark, tmp_path):
    store = str(tmp_path / "store")
    assert read_snapshot(spark, store) is None
    first = publish_snapshot(spark.createDataFrame([(1,)], "x int"), store)
    second = publish_snapshot(spark.createDataFrame([(2,), (3,)], "x int"), store)
    assert first != second
    assert read_snapshot(spark, store).count() == 2
    assert spark.read.parquet(first).count() == 1


def test_partition_read_prunes_other_partitions(spark, tmp_path):
    df = spark.createDataFrame([(1, "Russia"), (2, "France"), (3, "Russia")], "rank int, nationality string")
    df.write.partitionBy("nationality").parquet(str(tmp_path / "arch"))
    schema = T.StructType([T.StructField("rank", T.IntegerType()), T.StructField("nationality", T.StringType())])
    part = read_partition(spark, str(tmp_path / "arch"), schema, "nationality", "Russia")
    assert sorted(r["rank"] for r in part.collect()) == [1, 3]
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(nationality" in plan and "Russia" in plan


def test_number_lines_ignore_stray_spaces(spark, tmp_path):
    _write(str(tmp_path / "n" / "a.txt"), "7 ,  1.5 ,2,   -3e-2\n8,4\n")
    got = sorted(map(tuple, read_number_lines(spark, str(tmp_path / "n")).collect()))
    assert got == [(7, 0, 1.5), (7, 1, 2.0), (7, 2, -0.03), (8, 0, 4.0)]


def test_layers_forward_each_line_once(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "layers")
    _write(f"{landing}/f1.csv", 'id,title,note\n1,a,"x,y"\n2,NULL,\n')
    assert run_layers(spark, landing, root, FIELDS).count() == 2
    assert run_layers(spark, landing, root, FIELDS).count() == 2
    _write(f"{landing}/f2.csv", "id,title,note\n3,c,z\n3,c,z\n")
    master = run_layers(spark, landing, root, FIELDS)
    assert sorted(map(tuple, master.collect())) == [("1", "a", "x,y"), ("2", None, None), ("3", "c", "z"),
                                                   ("3", "c", "z")]


def test_stream_upserts_take_the_latest_record_in_any_arrival_order(spark, tmp_path):
    schema = dorm.STUDENT_LOAD_SCHEMA
    day = dt.datetime(2001, 1, 1, tzinfo=dt.timezone.utc)
    later = spark.createDataFrame([(2, 0, 1, "ANN", day, 5, "F")], schema)
    earlier = spark.createDataFrame([(1, 0, 1, "ann", day, 4, "F"), (1, 1, 2, "bob", None, None, None)], schema)
    src, store, ckpt = str(tmp_path / "src"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    later.write.mode("append").parquet(src)
    stream_upserts(spark, src, schema, store, ckpt, ["id"], dorm.SEQUENCE)
    earlier.write.mode("append").parquet(src)
    snap = stream_upserts(spark, src, schema, store, ckpt, ["id"], dorm.SEQUENCE)
    again = stream_upserts(spark, src, schema, store, ckpt, ["id"], dorm.SEQUENCE)
    want = [(1, "ANN", 5), (2, "bob", None)]
    assert sorted((r.id, r.name, r.room_id) for r in snap.collect()) == want
    assert sorted((r.id, r.name, r.room_id) for r in again.collect()) == want


def test_running_totals_survive_restart(spark, tmp_path):
    src, ckpt, store = str(tmp_path / "src"), str(tmp_path / "ckpt"), str(tmp_path / "res")
    schema = "k string, v long"
    spark.createDataFrame([("a", 1), ("b", 2)], schema).write.mode("append").parquet(src)

    def run():
        rows = spark.readStream.schema(schema).parquet(src)
        return running_totals(spark, rows, ["k"], {"s": F.sum("v"), "n": F.count("*")}, ckpt, store)

    assert sorted(map(tuple, run().collect())) == [("a", 1, 1), ("b", 2, 1)]
    spark.createDataFrame([("a", 10)], schema).write.mode("append").parquet(src)
    run()
    result = run()
    assert sorted(map(tuple, result.collect())) == [("a", 11, 2), ("b", 2, 1)]


def test_dorm_job_exports_reports(spark, tmp_path):
    rooms = spark.createDataFrame([(1, 0, 1, "R1"), (1, 1, 2, "R2"), (2, 0, 2, "R2b"), (1, 2, None, "bad")],
                                  dorm.ROOM_LOAD_SCHEMA)
    day = dt.datetime(2000, 2, 29, tzinfo=dt.timezone.utc)
    students = spark.createDataFrame([(1, 0, 10, "s", day, 1, "F"), (1, 1, 11, "t", day, 1, "M"),
                                      (1, 2, 12, "u", None, 3, None)], dorm.STUDENT_LOAD_SCHEMA)
    rooms.write.json(str(tmp_path / "rooms"))
    students.write.json(str(tmp_path / "students"))
    args = (str(tmp_path / "rooms"), str(tmp_path / "students"), str(tmp_path / "store"), str(tmp_path / "out"))
    summary = {r.report: r.row_count for r in dorm.load_and_export(spark, *args, fmt="xml").collect()}
    assert summary == {"occupancy": 2, "youngest_rooms": 2, "widest_age_gap": 2, "mixed_rooms": 1}
    rerun = {r.report: r.row_count for r in dorm.load_and_export(spark, *args, fmt="json").collect()}
    assert rerun == summary
    assert os.path.isdir(tmp_path / "out" / "mixed_rooms.xml")
    occupancy = spark.read.json(str(tmp_path / "out" / "occupancy.json"))
    assert sorted((r.room_id, r.name, r.num_students) for r in occupancy.collect()) == [(1, "R1", 2), (2, "R2b", 0)]


def test_inferred_csv_reads_types_and_header(spark, tmp_path):
    from quarry.sources.files import read_csv_inferred
    _write(str(tmp_path / "c" / "a.csv"), "id;score;name\n1;2.5;x\n2;3.0;y\n")
    df = read_csv_inferred(spark, str(tmp_path / "c"), sep=";")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "double", "string"]
    assert df.count() == 2


def test_dorm_export_runs_from_the_command_line(spark, tmp_path):
    from quarry import jobs
    rooms = spark.createDataFrame([(1, 0, 1, "R1")], dorm.ROOM_LOAD_SCHEMA)
    students = spark.createDataFrame([(1, 0, 10, "s", None, 1, "F")], dorm.STUDENT_LOAD_SCHEMA)
    rooms.write.json(str(tmp_path / "rooms"))
    students.write.json(str(tmp_path / "students"))
    code = jobs.main(["dorm-export", "--rooms", str(tmp_path / "rooms"), "--students", str(tmp_path / "students"),
                      "--store", str(tmp_path / "store"), "--out", str(tmp_path / "out"), "--format", "xml",
                      "--json-lines"])
    assert code == 0
    assert spark.read.json(str(tmp_path / "out" / "occupancy.json")).count() == 1


def test_snapshot_tags_mark_applied_batches(spark, tmp_path):
    from quarry.sources.sinks import snapshot_tag
    store = str(tmp_path / "tagged")
    assert snapshot_tag(spark, store) is None
    publish_snapshot(spark.createDataFrame([(1,)], "x int"), store, tag=4)
    assert snapshot_tag(spark, store) == 4
    publish_snapshot(spark.createDataFrame([(1,)], "x int"), store)
    assert snapshot_tag(spark, store) is None


def test_json_records_bind_by_name_whatever_the_key_order(spark, tmp_path):
    from quarry.sources.files import read_json_records
    _write(str(tmp_path / "j" / "a.json"),
           '{"name": "R1", "id": 1, "pos": 0, "batch_no": 1}\n{"batch_no": 1, "pos": 1, "id": 2, "name": null}\n')
    got = sorted(map(tuple, read_json_records(spark, str(tmp_path / "j"), dorm.ROOM_LOAD_SCHEMA,
                                              multi_line=False).collect()))
    assert got == [(1, 0, 1, "R1"), (1, 1, 2, None)]
    _write(str(tmp_path / "arr" / "a.json"), '[{"id": 3, "name": "R3", "batch_no": 2, "pos": 0}]')
    arr = read_json_records(spark, str(tmp_path / "arr"), dorm.ROOM_LOAD_SCHEMA)
    assert [tuple(r) for r in arr.collect()] == [(2, 0, 3, "R3")]


def test_dorm_export_from_json_array_files(spark, tmp_path):
    from quarry import jobs
    # Made-up room and student files, one JSON array each; the second file corrects the first.
    _write(str(tmp_path / "rooms" / "a.json"), '[{"id": 1, "name": "Blue"}, {"id": 2, "name": "Red"}]')
    _write(str(tmp_path / "rooms" / "b.json"), '[{"name": "Green", "id": 2}]')
    _write(str(tmp_path / "students" / "a.json"),
           '[{"birthday": "2000-02-29T00:00:00", "id": 7, "name": "ann", "room": 1, "sex": "F"},'
           ' {"birthday": "1999-01-01T00:00:00", "id": 8, "name": "bob", "room": 1, "sex": "M"},'
           ' {"birthday": "1999-01-01T00:00:00", "id": 8, "name": "bob", "room": 2, "sex": "M"}]')
    code = jobs.main(["dorm-export", "-r", str(tmp_path / "rooms"), "-s", str(tmp_path / "students"),
                      "--store", str(tmp_path / "store"), "--out", str(tmp_path / "out"), "-f", "json"])
    assert code == 0
    occupancy = spark.read.json(str(tmp_path / "out" / "occupancy.json"))
    assert sorted((r.room_id, r.name, r.num_students) for r in occupancy.collect()) == [(1, "Blue", 1), (2, "Green", 1)]
    assert spark.read.json(str(tmp_path / "out" / "mixed_rooms.json")).count() == 0


def test_declared_table_schemas_match_the_files(spark):
    from quarry.schemas import TABLE_SCHEMAS
    from quarry.tables import table_path
    from tests.oracle import data_dir
    root = data_dir("sf0.001")
    for name, ddl in TABLE_SCHEMAS.items():
        inferred = spark.read.parquet(table_path(root, name)).schema
        declared = spark.read.schema(ddl).parquet(table_path(root, name)).schema
        assert [(f.name, f.dataType) for f in declared.fields] == [(f.name, f.dataType) for f in inferred.fields], name


def test_incremental_load_counts_what_each_run_changed(spark, tmp_path):
    def file(name, text):
        _write(str(tmp_path / name), text)
        return str(tmp_path / name)

    rooms = file("rooms1.json", '[{"id": 1, "name": "Red"}, {"id": 2, "name": "Blue"}, {"id": 1, "name": null}, {"name": "no id"}]')
    changed = file("rooms2.json", '[{"id": 2, "name": "Blue"}, {"id": 1, "name": "Red"}, {"id": 3, "name": "Red"}]')
    students = file("students.json", '[{"id": 7, "name": "made up", "room": 3, "sex": "F"}, {"id": 8, "name": "made up", "room": 3, "sex": "M"}]')
    runs = [(1, rooms, None), (2, changed, students), (3, changed, students), (9, None, None)]
    found = dorm.incremental_load(spark, runs, str(tmp_path / "store"), str(tmp_path / "out"))
    assert {tuple(row) for row in found.collect()} == {
        (1, "room", 2, 0, 0, 2), (1, "student", 0, 0, 0, 0), (2, "room", 1, 1, 1, 3), (2, "student", 2, 0, 0, 2),
        (3, "room", 0, 0, 3, 3), (3, "student", 0, 0, 2, 2), (9, "room", 0, 0, 0, 3), (9, "student", 0, 0, 0, 2)}
    assert [r.name for r in spark.read.json(str(tmp_path / "out" / "mixed_rooms.json")).collect()] == ["Red"]


def test_profile_of_undeclared_csv_files(spark, tmp_path):
    from quarry.sources.profile import profile_csv
    # Made-up lines: a number beyond 64 bits, a date that does not exist, ties, quotes and line breaks.
    _write(str(tmp_path / "in" / "day=1" / "a.csv"),
           'id,big,when,bad_date,text,none\n-1,99999999999999999999,2024-02-29T23:59:59Z,2023-02-29T00:00:00Z,"b\nc",\n2,1.5,NULL,,B,null\n')
    _write(str(tmp_path / "in" / "day=2" / "b.csv"), 'id,big,when,bad_date,text,none\n2,7,null,,"a ""q""",\n2,,,,B,\n3,,,,"b\nc",\n')
    assert {tuple(row) for row in profile_csv(spark, str(tmp_path / "in")).collect()} == {
        ("id", "bigint", 5, 0, 3, "2", 3), ("big", "double", 3, 2, 3, "1.5", 1), ("when", "timestamp", 1, 4, 1, "2024-02-29T23:59:59Z", 1),
        ("bad_date", "string", 1, 4, 1, "2023-02-29T00:00:00Z", 1), ("text", "string", 5, 0, 3, "B", 2), ("none", "string", 0, 5, 0, None, 0)}

"""Dormitory register: upserts of room and student load batches, four room reports, export.

Load batches are replayed as keyed upserts: for each id the record with the highest
``(batch_no, pos)`` wins, whatever order the records arrive in.  The current state is kept
as published snapshots (see :mod:`quarry.sources.sinks`): each run writes a new version and
publishes it only once the write has finished, so the version being read is never touched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import whole_years_between
from quarry.operators.relational import latest_by_key, split_null_keys
from quarry.session import work_dir
from quarry.sources.files import read_json_array_files, read_json_records
from quarry.sources.sinks import read_snapshot, write_json_records, write_xml
from quarry.streaming.upserts import merge_records, upsert_counted
from quarry.tables import read_table

SEQUENCE = ["batch_no", "pos"]
ROOM_COLUMNS = ["id", "name"]
STUDENT_COLUMNS = ["id", "name", "birthday", "room_id", "sex"]
ROOM_LOAD_SCHEMA = T.StructType([
    T.StructField("batch_no", T.IntegerType()), T.StructField("pos", T.LongType()),
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
])
STUDENT_LOAD_SCHEMA = T.StructType([
    T.StructField("batch_no", T.IntegerType()), T.StructField("pos", T.LongType()),
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("birthday", T.TimestampType()), T.StructField("room_id", T.LongType()),
    T.StructField("sex", T.StringType()),
])
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
# Records of plain room and student files (one JSON array per file, no batch numbers).
ROOM_RECORD_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
STUDENT_RECORD_SCHEMA = T.StructType([
    T.StructField("birthday", T.TimestampType()), T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()), T.StructField("room", T.LongType()),
    T.StructField("room_id", T.LongType()), T.StructField("sex", T.StringType()),
])


# --------------------------------------------------------------------------- upserts

def current_records(loads: DataFrame, columns: list[str]) -> DataFrame:
    """The winning record per id (highest batch_no, then pos), null ids rejected."""
    valid, _ = split_null_keys(loads, ["id"])
    return latest_by_key(valid, ["id"], SEQUENCE).select(*columns)


def merge_into_snapshot(spark: SparkSession, loads: DataFrame, store: str, columns: list[str],
                        quarantine: str | None = None) -> DataFrame:
    """Upsert ``loads`` into the snapshot at ``store``, publish the new version, return it.

    The snapshot keeps each id's ``(batch_no, pos)`` so a record only replaces an older one:
    replaying any input again, in any order, changes nothing.  Records with a null id go to
    ``quarantine`` when given.
    """
    merge_records(spark, loads, store, ["id"], SEQUENCE, [*SEQUENCE, *columns], quarantine)
    return read_snapshot(spark, store)


# --------------------------------------------------------------------------- reports

def occupancy(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Current students per current room; empty rooms give 0, same-named rooms stay apart."""
    per_room = students.where(F.col("room_id").isNotNull()).groupBy("room_id").agg(
        F.count(F.lit(1)).alias("num_students"))
    return rooms.select(F.col("id").alias("room_id"), "name").join(per_room, "room_id", "left").select(
        "room_id", "name", F.coalesce("num_students", F.lit(0)).cast("bigint").alias("num_students"))


def youngest_rooms(rooms: DataFrame, students: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                   k: int = 5) -> DataFrame:
    """The k rooms with the lowest mean whole-year age at ``as_of`` (nulls last, then room_id)."""
    ages = students.where(F.col("birthday").isNotNull()).select(
        "room_id", whole_years_between(F.col("birthday"), F.lit(as_of).cast("timestamp")).alias("age"))
    per_room = ages.groupBy("room_id").agg(F.avg("age").cast("double").alias("avg_age"))
    return (rooms.select(F.col("id").alias("room_id"), "name").join(per_room, "room_id", "left")
            .orderBy(F.col("avg_age").asc_nulls_last(), F.asc("room_id")).limit(k))


def widest_age_gap(rooms: DataFrame, students: DataFrame, k: int = 5) -> DataFrame:
    """The k rooms with most whole years between earliest and latest birthday (nulls first)."""
    per_room = students.where(F.col("birthday").isNotNull()).groupBy("room_id").agg(
        whole_years_between(F.min("birthday"), F.max("birthday")).alias("age_difference"))
    return (rooms.select(F.col("id").alias("room_id"), "name").join(per_room, "room_id", "left")
            .orderBy(F.col("age_difference").desc_nulls_first(), F.asc("room_id")).limit(k))


def mixed_rooms(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Names of rooms housing at least two distinct non-null sexes; same-named rooms merge."""
    mixed = students.where(F.col("sex").isNotNull()).groupBy("room_id").agg(
        (F.min("sex") != F.max("sex")).alias("mixed")).where("mixed")
    return rooms.join(mixed.select(F.col("room_id").alias("id")), "id", "left_semi").select("name").distinct()


REPORTS = {
    "occupancy": occupancy,
    "youngest_rooms": youngest_rooms,
    "widest_age_gap": widest_age_gap,
    "mixed_rooms": mixed_rooms,
}


# --------------------------------------------------------------------------- jobs

def read_loads(spark: SparkSession, rooms_path: str, students_path: str,
               arrays: bool = False, after: tuple[int, int] = (0, 0)) -> tuple[DataFrame, DataFrame]:
    """Room and student load records.

    JSON Lines records carry their own ``batch_no`` and ``pos``.  With ``arrays`` each file
    holds one JSON array of plain records (a student's room under ``room`` or ``room_id``);
    files apply in path order and records in array order, numbered above the batches ``after``
    that earlier runs stored of rooms and of students.
    """
    if not arrays:
        return (read_json_records(spark, rooms_path, ROOM_LOAD_SCHEMA, False),
                read_json_records(spark, students_path, STUDENT_LOAD_SCHEMA, False))
    rooms = read_json_array_files(spark, rooms_path, ROOM_RECORD_SCHEMA, after[0])
    students = read_json_array_files(spark, students_path, STUDENT_RECORD_SCHEMA, after[1]).select(
        "batch_no", "pos", "id", "name", "birthday", F.coalesce("room_id", "room").alias("room_id"), "sex")
    return rooms, students


def _last_batch(spark: SparkSession, store: str) -> int:
    """The highest batch number in a snapshot, 0 before its first version."""
    stored = read_snapshot(spark, store)
    return (stored.agg(F.max("batch_no")).first()[0] or 0) if stored is not None else 0


def load_and_export(spark: SparkSession, rooms_path: str, students_path: str, store: str, out: str,
                    fmt: str = "json", arrays: bool = False) -> DataFrame:
    """The dormitory job: load both inputs, upsert rooms then students, export the reports.

    Returns one row per report with the number of rows written for it.  Every report is
    written as JSON records with nulls kept, and also as XML when ``fmt`` is ``xml``.
    """
    if fmt not in ("json", "xml"):
        raise ValueError("fmt must be json or xml")
    after = tuple(_last_batch(spark, f"{store}/{name}") for name in ("rooms", "students"))
    room_loads, student_loads = read_loads(spark, rooms_path, students_path, arrays, after)
    rooms = merge_into_snapshot(spark, room_loads, f"{store}/rooms", ROOM_COLUMNS, f"{store}/rejected_rooms")
    students = merge_into_snapshot(spark, student_loads, f"{store}/students", STUDENT_COLUMNS,
                                   f"{store}/rejected_students")
    return export_reports(spark, rooms.select(*ROOM_COLUMNS), students.select(*STUDENT_COLUMNS), out, fmt)


def export_reports(spark: SparkSession, rooms: DataFrame, students: DataFrame, out: str, fmt: str = "json") -> DataFrame:
    """Write the four room reports anew under ``out``; returns the number of rows of each."""
    counts = []
    for name, report in REPORTS.items():
        result = report(rooms, students)
        write_json_records(result, f"{out}/{name}.json")
        if fmt == "xml":
            write_xml(result, f"{out}/{name}.xml")
        # JSON Lines: one record per line, so counting lines counts the rows written.
        counts.append((name, spark.read.text(f"{out}/{name}.json").count()))
    return spark.createDataFrame(counts, "report string, row_count bigint")


def incremental_load(spark: SparkSession, runs: Iterable[tuple[int, str | None, str | None]], store: str, out: str) -> DataFrame:
    """Load room and student files run after run, and report what each run changed.

    A run is its number, its room file and its student file, each one JSON array of records or
    None where no file came.  An id's last record in a file wins and overwrites what earlier runs
    stored; records without an id are left out.  After each run the four room reports are written
    anew from all that is stored.  Returns ``run``, ``entity`` (room or student), ``inserted``,
    ``updated``, ``unchanged`` (ids of the file) and ``stored`` (all ids).  Loading a file again
    at once inserts and updates nothing.
    """
    changes, names = [], ("inserted", "updated", "unchanged", "stored")
    entities = {"room": (ROOM_RECORD_SCHEMA, ROOM_COLUMNS), "student": (STUDENT_RECORD_SCHEMA, STUDENT_COLUMNS)}
    for run, *files in runs:
        stored = []
        for (entity, (schema, columns)), file in zip(entities.items(), files, strict=True):
            records = spark.createDataFrame([], schema) if file is None else read_json_array_files(spark, file, schema)
            if entity == "student":
                records = records.withColumn("room_id", F.coalesce("room_id", "room"))
            if file is not None:
                records = current_records(records, columns)
            counts = upsert_counted(spark, records.select(*columns), f"{store}/{entity}s", "id")
            changes.append((run, entity, *map(counts.__getitem__, names)))
            stored.append(read_snapshot(spark, f"{store}/{entity}s"))
        export_reports(spark, *stored, out)
    return spark.createDataFrame(changes, "run int, entity string, " + ", ".join(f"{name} bigint" for name in names))


# --------------------------------------------------------------------------- runners

def _current(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The winning record per id (highest batch_no, then pos), null ids rejected. Reads the tables under
    ``root``."""
    rooms = current_records(read_table(spark, root, "dorm_room_load"), ROOM_COLUMNS)
    students = current_records(read_table(spark, root, "dorm_student_load"), STUDENT_COLUMNS)
    return rooms, students


def dorm_upsert_rooms(spark: SparkSession, root: str) -> DataFrame:
    """Upsert ``loads`` into the snapshot at ``store``, publish the new version, return it. Reads the tables
    under ``root``."""
    store = work_dir(spark, "dorm_rooms")
    snap = merge_into_snapshot(spark, read_table(spark, root, "dorm_room_load"), f"{store}/rooms", ROOM_COLUMNS,
                               f"{store}/rejected")
    return snap.select(*ROOM_COLUMNS)


def dorm_upsert_students(spark: SparkSession, root: str) -> DataFrame:
    """Upsert ``loads`` into the snapshot at ``store``, publish the new version, return it. Reads the tables
    under ``root``."""
    store = work_dir(spark, "dorm_students")
    snap = merge_into_snapshot(spark, read_table(spark, root, "dorm_student_load"), f"{store}/students",
                               STUDENT_COLUMNS, f"{store}/rejected")
    return snap.select(*STUDENT_COLUMNS)


def dorm_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Current students per current room; empty rooms give 0, same-named rooms stay apart. Reads the tables
    under ``root``."""
    return occupancy(*_current(spark, root))


def dorm_youngest_rooms(spark: SparkSession, root: str) -> DataFrame:
    """The k rooms with the lowest mean whole-year age at ``as_of`` (nulls last, then room_id). Reads the
    tables under ``root``."""
    return youngest_rooms(*_current(spark, root))


def dorm_widest_age_gap(spark: SparkSession, root: str) -> DataFrame:
    """The k rooms with most whole years between earliest and latest birthday (nulls first). Reads the tables
    under ``root``."""
    return widest_age_gap(*_current(spark, root))


def dorm_mixed_rooms(spark: SparkSession, root: str) -> DataFrame:
    """Names of rooms housing at least two distinct non-null sexes; same-named rooms merge. Reads the tables
    under ``root``."""
    return mixed_rooms(*_current(spark, root))


# --------------------------------------------------------------------------- SQL statements

_CURRENT_SQL = """
WITH rooms AS (
  SELECT id, name FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_no DESC, pos DESC) AS rn
                        FROM dorm_room_load WHERE id IS NOT NULL) WHERE rn = 1
), students AS (
  SELECT id, name, birthday, room_id, sex FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_no DESC, pos DESC) AS rn
    FROM dorm_student_load WHERE id IS NOT NULL) WHERE rn = 1
)"""
_YEARS_SQL = """(year({e}) - year({s}) - CASE WHEN
  (month({e}) * 100 + day({e})) * 86400000000 + epoch_us({e}) - epoch_us(date_trunc('day', {e}))
  < (month({s}) * 100 + day({s})) * 86400000000 + epoch_us({s}) - epoch_us(date_trunc('day', {s}))
  THEN 1 ELSE 0 END)"""

DORM_UPSERT_ROOMS_SQL = _CURRENT_SQL + " SELECT * FROM rooms"
DORM_UPSERT_STUDENTS_SQL = _CURRENT_SQL + " SELECT * FROM students"
DORM_OCCUPANCY_SQL = _CURRENT_SQL + """
SELECT r.id AS room_id, r.name, count(s.id) AS num_students
FROM rooms r LEFT JOIN students s ON s.room_id = r.id GROUP BY r.id, r.name
"""
DORM_YOUNGEST_ROOMS_SQL = _CURRENT_SQL + """
SELECT r.id AS room_id, r.name, avg(""" + _YEARS_SQL.format(
    s="timezone('UTC', s.birthday)", e="TIMESTAMP '2026-01-01 00:00:00'") + """) AS avg_age
FROM rooms r LEFT JOIN students s ON s.room_id = r.id AND s.birthday IS NOT NULL
GROUP BY r.id, r.name ORDER BY avg_age ASC NULLS LAST, room_id LIMIT 5
"""
DORM_WIDEST_AGE_GAP_SQL = _CURRENT_SQL + """
SELECT room_id, name, """ + _YEARS_SQL.format(s="lo", e="hi") + """ AS age_difference FROM (
  SELECT r.id AS room_id, r.name, timezone('UTC', min(s.birthday)) AS lo, timezone('UTC', max(s.birthday)) AS hi
  FROM rooms r LEFT JOIN students s ON s.room_id = r.id GROUP BY r.id, r.name
) ORDER BY age_difference DESC NULLS FIRST, room_id LIMIT 5
"""
DORM_MIXED_ROOMS_SQL = _CURRENT_SQL + """
SELECT DISTINCT r.name FROM rooms r JOIN students s ON s.room_id = r.id
GROUP BY r.id, r.name HAVING count(DISTINCT s.sex) >= 2
"""

REPORT_SQL = {
    "dorm_upsert_rooms": DORM_UPSERT_ROOMS_SQL,
    "dorm_upsert_students": DORM_UPSERT_STUDENTS_SQL,
    "dorm_occupancy": DORM_OCCUPANCY_SQL,
    "dorm_youngest_rooms": DORM_YOUNGEST_ROOMS_SQL,
    "dorm_widest_age_gap": DORM_WIDEST_AGE_GAP_SQL,
    "dorm_mixed_rooms": DORM_MIXED_ROOMS_SQL,
}


def student_moves(loads: DataFrame) -> DataFrame:
    """Students whose current room differs from the room of their first record, with the
    batches of both records.  First and current records come from one aggregate per id."""
    valid, _ = split_null_keys(loads, ["id"])
    order = F.struct("batch_no", "pos")
    per_id = valid.groupBy("id").agg(
        F.min_by("room_id", order).alias("first_room_id"), F.max_by("room_id", order).alias("current_room_id"),
        F.min(order).alias("__first"), F.max(order).alias("__last"))
    return per_id.where(~F.col("first_room_id").eqNullSafe(F.col("current_room_id"))).select(
        "id", "first_room_id", "current_room_id", F.col("__first.batch_no").alias("first_batch"),
        F.col("__last.batch_no").alias("current_batch"))


def dorm_student_moves(spark: SparkSession, root: str) -> DataFrame:
    """Students whose current room differs from the room of their first record, with the batches of both
    records. First and current records come from one aggregate per id. Reads the tables under ``root``."""
    return student_moves(read_table(spark, root, "dorm_student_load"))


DORM_STUDENT_MOVES_SQL = """
SELECT id, first_room_id, current_room_id, first_batch, current_batch FROM (
  SELECT id,
         arg_min_null(room_id, (batch_no, pos)) AS first_room_id,
         arg_max_null(room_id, (batch_no, pos)) AS current_room_id,
         arg_min_null(batch_no, (batch_no, pos)) AS first_batch,
         arg_max_null(batch_no, (batch_no, pos)) AS current_batch
  FROM dorm_student_load WHERE id IS NOT NULL GROUP BY id
) WHERE first_room_id IS DISTINCT FROM current_room_id
"""
REPORT_SQL["dorm_student_moves"] = DORM_STUDENT_MOVES_SQL

"""Command-line entry points for the jobs that read and write files.

    python -m quarry.jobs dorm-export -r rooms.json -s students.json --store D --out O [-f xml]
    python -m quarry.jobs app-layers --landing L --root D
    python -m quarry.jobs richlist --people P --countries C --archive A --out O

Each job runs on the session ``spark-submit`` (or the environment) provides; paths may be
on any file system Spark can write to.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from quarry.plans import dorm, richlist
from quarry.plans.apps import LISTING_FIELDS
from quarry.streaming.layers import run_layers


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quarry.jobs")
    jobs = parser.add_subparsers(dest="job", required=True)
    d = jobs.add_parser("dorm-export", help="upsert room and student loads, export the room reports")
    d.add_argument("-r", "--rooms", required=True, help="room file(s): one JSON array of {id, name} per file")
    d.add_argument("-s", "--students", required=True,
                   help="student file(s): one JSON array of {birthday, id, name, room, sex} per file")
    d.add_argument("-f", "--format", choices=("json", "xml"), default="json")
    d.add_argument("--store", required=True, help="folder of the published room and student snapshots")
    d.add_argument("--out", required=True, help="folder of the exported reports")
    d.add_argument("--json-lines", action="store_true",
                   help="inputs are JSON Lines records that carry batch_no and pos")
    a = jobs.add_parser("app-layers", help="load landed CSV files and promote raw -> stage -> master")
    a.add_argument("--landing", required=True)
    a.add_argument("--root", required=True)
    r = jobs.add_parser("richlist", help="clean the rich list, join countries, append the archive partition")
    r.add_argument("--people", required=True)
    r.add_argument("--countries", required=True)
    r.add_argument("--archive", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--nationality", default="Russia")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    if args.job == "dorm-export":
        result = dorm.load_and_export(spark, args.rooms, args.students, args.store, args.out, args.format,
                                      arrays=not args.json_lines)
    elif args.job == "app-layers":
        result = run_layers(spark, args.landing, args.root, LISTING_FIELDS).groupBy().count()
    else:
        result = richlist.clean_join_union(spark, args.people, args.countries, args.archive, args.out,
                                           args.nationality).groupBy().count()
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

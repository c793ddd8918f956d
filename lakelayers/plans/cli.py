"""Command-line entry points for the lake's jobs, for ``spark-submit`` or a scheduler.

Usage::

    python -m lakelayers.plans.cli raw-to-bronze  --source D --bronze B [--layout L] [--quarantine Q] [--at T]
    python -m lakelayers.plans.cli bronze-to-silver --bronze B --silver S [--at T]
    python -m lakelayers.plans.cli full-refresh   --source D --bronze B --silver S [--sep ';'] [--schema DDL]
    python -m lakelayers.plans.cli stream-to-bronze --source D --bronze B --checkpoint C [--layout L]
    python -m lakelayers.plans.cli silver-to-gold --silver S --gold G
    python -m lakelayers.plans.cli count-rows     --table P
    python -m lakelayers.plans.cli verify-write   --target L [--table P]

For tables in an S3-compatible store, put ``--s3-endpoint URL`` before the
command; the access keys are read from the environment only.

Times are ISO 8601 (``2024-01-01T00:00:00Z``); without one the current time
is used. Each command prints a short report; a failed check exits non-zero.
``verify-write`` without ``--table`` writes a two-row sample table.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import logging
import sys

from pyspark.sql import SparkSession

from lakelayers.operators import checks
from lakelayers.plans import gold, jobs, quarantine
from lakelayers.plans.taxi_layouts import CURRENT_LAYOUT, LEGACY_LAYOUT
from lakelayers.sources import lake, parquet
from lakelayers.streaming import ingest

# Declared layouts a raw load can use instead of inferring types.
LAYOUTS = {"current": CURRENT_LAYOUT, "legacy": LEGACY_LAYOUT}


def _time(text: str | None) -> _dt.datetime | None:
    if not text:
        return None
    t = _dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return t if t.tzinfo else t.replace(tzinfo=_dt.timezone.utc)


def _add_csv_options(p: argparse.ArgumentParser) -> None:
    p.add_argument("--sep", default=",", help="what separates fields")
    p.add_argument("--quote", default='"', help="what encloses a value that holds separators")
    p.add_argument("--by-name", action="store_true", help="match differing headers by name")
    layout = p.add_mutually_exclusive_group()
    layout.add_argument("--layout", choices=sorted(LAYOUTS), help="declare a known layout instead of inferring types")
    layout.add_argument("--schema", help="declare the layout as names and types, such as 'id bigint, price double'")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lakelayers", description="Layered lake jobs on Spark")
    p.add_argument(
        "--s3-endpoint",
        help=f"S3-compatible store behind s3a:// locations; keys come from {lake.ACCESS_KEY_ENV} and {lake.SECRET_KEY_ENV}",
    )
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("raw-to-bronze", help="load a folder of CSV exports into bronze")
    r.add_argument("--source", required=True)
    r.add_argument("--bronze", required=True)
    _add_csv_options(r)
    r.add_argument("--quarantine", help="set malformed lines aside in this table; needs a declared layout")
    r.add_argument("--at")
    s = sub.add_parser("bronze-to-silver", help="refine bronze into silver")
    s.add_argument("--bronze", required=True)
    s.add_argument("--silver", required=True)
    s.add_argument("--at")
    f = sub.add_parser("full-refresh", help="bronze, silver and the count check")
    f.add_argument("--source", required=True)
    f.add_argument("--bronze", required=True)
    f.add_argument("--silver", required=True)
    _add_csv_options(f)
    f.add_argument("--drop", nargs="*", default=jobs.TAXI_DROPPED, help="columns that silver leaves out")
    f.add_argument("--ratio", nargs=3, default=jobs.TAXI_RATIO, metavar=("NAME", "NUMERATOR", "DENOMINATOR"))
    f.add_argument("--bronze-at")
    f.add_argument("--silver-at")
    t = sub.add_parser("stream-to-bronze", help="append newly landed exports to bronze, then stop")
    t.add_argument("--source", required=True)
    t.add_argument("--bronze", required=True)
    t.add_argument("--checkpoint", required=True)
    t.add_argument("--layout", choices=sorted(LAYOUTS), default="current")
    t.add_argument("--files-per-batch", type=int)
    g = sub.add_parser("silver-to-gold", help="totals by pickup day and zone")
    g.add_argument("--silver", required=True)
    g.add_argument("--gold", required=True)
    c = sub.add_parser("count-rows", help="exact row count of a stored table")
    c.add_argument("--table", required=True)
    v = sub.add_parser("verify-write", help="write a table and read it back")
    v.add_argument("--target", required=True)
    v.add_argument("--table")
    return p


def run(spark: SparkSession, argv: list[str]) -> int:
    """Run one command in ``spark``; returns the exit code."""
    args = _parser().parse_args(argv)
    if args.s3_endpoint:
        plain = args.s3_endpoint.startswith("http://")
        lake.apply_settings(spark, lake.s3a_settings(args.s3_endpoint, ssl=not plain))
    if args.command == "raw-to-bronze" and args.quarantine:
        report = quarantine.load_with_quarantine(
            spark,
            args.source,
            args.bronze,
            args.quarantine,
            args.schema or LAYOUTS[args.layout or "current"],
            at=_time(args.at),
            field_options={"sep": args.sep, "quote": args.quote},
        )
        for row in report.orderBy("file_name").collect():
            print(f"{row['file_name']}: loaded {row['rows_loaded']} rows, set {row['rows_set_aside']} aside")
    elif args.command == "raw-to-bronze":
        load = jobs.raw_to_bronze(
            spark,
            args.source,
            args.bronze,
            at=_time(args.at),
            by_name=args.by_name,
            schema=args.schema or LAYOUTS.get(args.layout),
            field_options={"sep": args.sep, "quote": args.quote},
        )
        for row in load.rows_per_file(spark).collect():
            print(f"loaded {row['row_count']} rows from {row['file_name']}")
        print("schema: " + ", ".join(f"{c} {t}" for c, t in zip(load.read.columns, load.read.types)))
        print(f"wrote {load.rows_written} rows to {args.bronze}")
    elif args.command == "bronze-to-silver":
        rows = jobs.bronze_to_silver(spark, args.bronze, args.silver, at=_time(args.at))
        print(f"wrote {rows} rows to {args.silver}")
    elif args.command == "full-refresh":
        try:
            row = jobs.full_refresh(
                spark,
                args.source,
                args.bronze,
                args.silver,
                _time(args.bronze_at),
                _time(args.silver_at),
                recipe=jobs.silver_recipe(args.drop, args.ratio),
                by_name=args.by_name,
                schema=args.schema or LAYOUTS.get(args.layout),
                field_options={"sep": args.sep, "quote": args.quote},
            ).collect()[0]
        except checks.CountMismatchError as e:
            print(str(e), file=sys.stderr)
            return 1
        print(f"bronze {row['bronze_rows']} rows, silver {row['silver_rows']} rows: counts match")
    elif args.command == "stream-to-bronze":
        ingest.run_raw_to_bronze_once(
            spark,
            args.source,
            args.bronze,
            args.checkpoint,
            LAYOUTS[args.layout],
            max_files_per_trigger=args.files_per_batch,
        )
        print(f"bronze now holds {checks.count_of(parquet.read_parquet(spark, args.bronze))} rows")
    elif args.command == "silver-to-gold":
        stored = gold.silver_to_gold(spark, args.silver, args.gold)
        print(f"wrote {checks.count_of(stored)} rows to {args.gold}")
    elif args.command == "count-rows":
        print(checks.count_of(parquet.read_parquet(spark, args.table)))
    elif args.command == "verify-write":
        df = (
            parquet.read_parquet(spark, args.table)
            if args.table
            else spark.createDataFrame([("test", 1), ("data", 2)], "col1 string, col2 bigint")
        )
        row = checks.verified_write(df, args.target).collect()[0]
        print(f"wrote {row['rows_written']} rows, read back {row['rows_read']}")
        if not row["counts_match"]:
            return 1
    return 0


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    _parser().parse_args(args)  # usage errors and --help before any session starts
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName("lakelayers").getOrCreate()
    return run(spark, args)


if __name__ == "__main__":
    sys.exit(main())

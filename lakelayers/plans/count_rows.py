"""Print the exact row count of a stored Parquet table.

Usage: ``python -m lakelayers.plans.count_rows [--s3-endpoint URL] <table location>``

Repeated rows and rows whose values are all NULL count. The count reads
Parquet footers, not column values.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from lakelayers.operators import checks
from lakelayers.plans import cli
from lakelayers.sources import parquet


def stored_row_count(spark: SparkSession, location: str) -> DataFrame:
    """One row, ``row_count``, for the Parquet table at ``location``."""
    return checks.row_count(parquet.read_parquet(spark, location))


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if not args or args[-1].startswith("-"):
        print("usage: python -m lakelayers.plans.count_rows [--s3-endpoint URL] <table location>", file=sys.stderr)
        return 2
    return cli.main([*args[:-1], "count-rows", "--table", args[-1]])


if __name__ == "__main__":
    sys.exit(main())

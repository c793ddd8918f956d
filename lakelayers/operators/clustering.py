"""Store a table so that filters on two columns, or on either, read few files."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelayers.sources import parquet

#: Spark's quantile summaries are off by at most one place in so many.
ACCURACY = 20_000
CELL = "cell to store in"
#: Stands for NULL, below any other value.
LOWEST = -float(1 << 40)


def with_cell(df: DataFrame, first: str, second: str, files: int) -> DataFrame:
    """``df`` with the column ``CELL``, from 0 to below ``files``, equal for rows that should share a file.

    Rows are cut into slabs of equal size by ``first``, and each slab by
    ``second``. So a value of either column lies in about the square root of all
    cells, and a pair of values in one or a few. Equal values are told apart by
    a hash of the row, so that a common value or NULL fills several cells
    evenly instead of one. Both columns are numbers or timestamps.
    """
    slabs = max(1, math.isqrt(files))
    parts = files // slabs
    noise = F.pmod(F.xxhash64(*df.columns), F.lit(1 << 20)) / (1 << 20)
    places = [(F.coalesce(_number(df, c), F.lit(LOWEST)) + noise).alias(place) for place, c in (("x", first), ("y", second))]
    rows = df.select(F.struct(*df.columns).alias("row"), *places)
    # The tables of cuts have one row, and one row for each slab.
    rows = rows.crossJoin(F.broadcast(rows.agg(_cuts("x", slabs)))).withColumn("slab", _passed("x")).drop("cuts")
    rows = rows.join(F.broadcast(rows.groupBy("slab").agg(_cuts("y", parts))), "slab")
    return rows.select("row.*", (F.col("slab") * parts + _passed("y")).alias(CELL))


def _cuts(column: str, parts: int) -> Column:
    """Where a column is to be cut into parts of equal size."""
    shares = [i / parts for i in range(1, parts)]
    return (F.percentile_approx(column, shares, ACCURACY) if shares else F.any_value(F.array().cast("array<double>"))).alias("cuts")


def _passed(column: str) -> Column:
    """How many of the cuts lie below a value."""
    return F.size(F.filter("cuts", lambda cut: cut < F.col(column)))


def _number(df: DataFrame, column: str) -> Column:
    kind = df.schema[column].dataType.typeName()
    return (F.unix_seconds(column) if kind == "timestamp" else F.col(column)).cast("double")


def write_clustered(df: DataFrame, location: str, first: str, second: str, files: int) -> None:
    """Replace the table at ``location`` by ``df``, in at most ``files`` files of about equal size."""
    cells = with_cell(df, first, second, files)
    dealt = cells.repartitionById(files, F.col(CELL).cast("int")).sortWithinPartitions(second, first)
    parquet.write_parquet(dealt.drop(CELL), location)

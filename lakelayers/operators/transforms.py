"""Column transforms between layers: drop, ratio and processing stamp.

Each is a plain ``DataFrame -> DataFrame`` function (usable with
``df.transform``) built from projections only, so Catalyst folds a chain of
them into one ``Project`` over the scan: no shuffle, no Python, and dropped
columns are never read from Parquet.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STAMP_COLUMN = "etl_processed_at"


def quoted(name: str) -> Column:
    """A column reference that is safe for names holding dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove the named columns, matching names without regard to case.

    Names the table lacks are ignored. Other columns keep their order, names,
    types and values.
    """
    lowered = {n.lower() for n in names}
    keep = [c for c in df.columns if c.lower() not in lowered]
    if len(keep) == len(df.columns):
        return df
    return df.select(*[quoted(c) for c in keep])


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` per row; NULL for a NULL operand or a zero divisor.

    Text operands are read as numbers first (text that is not a number gives
    NULL). Negative values pass and NaN propagates. The result does not
    depend on the session's ANSI setting.
    """
    return F.try_divide(numerator, denominator)


def _numeric(df: DataFrame, name: str) -> Column:
    field = df.schema[name]
    c = quoted(name)
    if isinstance(field.dataType, T.StringType):
        return c.try_cast("double")
    if isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return c.cast("double")
    return c


def with_ratio(df: DataFrame, name: str, numerator: str, denominator: str) -> DataFrame:
    """Append column ``name`` = ``numerator / denominator`` (see :func:`ratio`).

    A missing input column is an error raised before any data is read.
    """
    for col_name in (numerator, denominator):
        if col_name not in df.columns:
            lowered = {c.lower(): c for c in df.columns}
            if col_name.lower() not in lowered:
                raise ValueError(f"column {col_name!r} not found in {df.columns}")
    num = _resolve(df, numerator)
    den = _resolve(df, denominator)
    return df.withColumn(name, ratio(_numeric(df, num), _numeric(df, den)))


def _resolve(df: DataFrame, name: str) -> str:
    if name in df.columns:
        return name
    return {c.lower(): c for c in df.columns}[name.lower()]


def stamp_value(at: _dt.datetime | None = None) -> Column:
    """A timestamp literal for ``at``, or for the current time when None.

    The time is taken once, when this is called, so every row of the table
    carries the same value however the work is split, and re-reading the
    lazy result does not change it. A naive ``at`` is taken as UTC.
    """
    if at is None:
        at = _dt.datetime.now(_dt.timezone.utc)
    elif at.tzinfo is None:
        at = at.replace(tzinfo=_dt.timezone.utc)
    return F.lit(at).cast("timestamp")


def stamp(df: DataFrame, at: _dt.datetime | None = None, column: str = STAMP_COLUMN) -> DataFrame:
    """Set the processing time.

    When ``column`` exists it is replaced in place (its position is kept);
    otherwise it is appended as the last column.
    """
    value = stamp_value(at)
    existing = [c for c in df.columns if c.lower() == column.lower()]
    if existing:
        return df.select(
            *[(value.alias(c) if c == existing[0] else quoted(c)) for c in df.columns]
        )
    return df.select(*[quoted(c) for c in df.columns], value.alias(column))

"""Parquet tables: scans of a table folder or a wildcard, and a guarded overwrite.

A layer table is a folder of Parquet part files. Reads keep the stored column
names (case and spaces included) and types; Spark prunes columns and pushes
filters into the scan. Writes replace the rows and the schema at a location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.sources import fs


def read_parquet(spark: SparkSession, location: str) -> DataFrame:
    """All rows of the Parquet table stored at ``location`` (a folder of parts)."""
    return spark.read.parquet(location)


def read_parquet_glob(spark: SparkSession, pattern: str) -> DataFrame:
    """The rows of every Parquet file matching a wildcard such as ``S/*.parquet``.

    Files that do not match (markers, checksums) are not read.
    """
    return spark.read.parquet(pattern)


def check_not_own_source(spark: SparkSession, df: DataFrame, location: str) -> None:
    """Refuse to replace a location that holds a file ``df`` is read from.

    Overwriting deletes the target before the new rows are computed, so a
    table written onto its own source would be destroyed. Checked before
    anything is written.
    """
    source = fs.first_inside(spark, df.inputFiles(), location)
    if source:
        raise ValueError(f"refusing to overwrite {location}: it holds {source}, an input of the table being written")


def _stream_log(location: str) -> str:
    """Where a stream that writes to ``location`` lists the files that count."""
    return location.rstrip("/") + "/_spark_metadata"


def check_stream_target(spark: SparkSession, location: str) -> None:
    """Refuse to stream into a table that a batch has written, as its rows would vanish."""
    if fs.exists(spark, location) and not fs.exists(spark, _stream_log(location)) and fs.list_files(spark, location):
        raise ValueError(f"{location} was written in batch; stream into a table of its own")


def check_batch_target(spark: SparkSession, location: str) -> None:
    """Refuse to replace a table that a stream writes, as the stream could not go on."""
    if fs.exists(spark, _stream_log(location)):
        raise ValueError(f"{location} is written by a stream; load into a table of its own")


def write_parquet(df: DataFrame, location: str, observation=None) -> None:
    """Replace the table at ``location`` with ``df``: rows, names and types.

    Fails before writing when ``location`` holds any input file of ``df``, or
    is written by a stream.
    With an :class:`pyspark.sql.Observation`, the row count is taken during
    the write itself rather than by another pass.
    """
    spark = df.sparkSession
    check_not_own_source(spark, df, location)
    check_batch_target(spark, location)
    out = df.observe(observation, F.count(F.lit(1)).alias("rows")) if observation is not None else df
    out.write.mode("overwrite").parquet(location)

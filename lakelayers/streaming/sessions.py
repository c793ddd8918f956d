"""Group a stream of events into sessions of one user each, whatever order they arrive in.

Spark keeps recent events and open sessions as state. A session is written once
no event within the allowed lateness can still extend it or join it to another,
so each is written once and never changes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelayers.sources import parquet
from lakelayers.streaming.ingest import MAX_FILE_AGE


def sessions_of(events: DataFrame, user: str, time: str, gap: _dt.timedelta, lateness: _dt.timedelta) -> DataFrame:
    """One row for each session: ``user``, ``session_start``, ``session_end`` and ``event_count``.

    A user's events belong to one session as long as each comes less than
    ``gap`` after the one before. Rows that are equal in every column are one
    event; those without a user or time belong to no session. ``events`` is a
    stream or a table. In a stream, an event is dropped if its time is more than
    ``lateness`` behind the latest one seen by earlier batches.
    """
    seconds = lambda t: f"{t // _dt.timedelta(microseconds=1)} microseconds"
    # A window also takes in an event at its very end, which comes too late here.
    window = F.session_window(F.col(time), seconds(gap - _dt.timedelta(microseconds=1)))
    # One condition on both: Spark would apply one on the user alone first, and those events also move time on.
    known = events.withWatermark(time, seconds(lateness)).where(F.when(F.col(user).isNotNull(), F.col(time)).isNotNull())
    counted = known.dropDuplicates(events.columns).groupBy(user, window).agg(
        F.min(time).alias("session_start"), F.max(time).alias("session_end"), F.count("*").alias("event_count")
    )
    return counted.select(user, "session_start", "session_end", "event_count")


def run_sessions_once(
    spark: SparkSession,
    source: str,
    sessions: str,
    checkpoint: str,
    schema: T.StructType,
    gap: _dt.timedelta,
    lateness: _dt.timedelta,
    user: str = "user_id",
    time: str = "ts",
    max_files_per_trigger: int | None = None,
) -> None:
    """Take in the Parquet files that have landed in ``source``, append closed sessions, then stop.

    Progress and state are kept at ``checkpoint``: the next run goes on where
    this one stopped, also after a failure, without losing or doubling events.
    """
    parquet.check_stream_target(spark, sessions)
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    found = sessions_of(reader.parquet(source), user, time, gap, lateness)
    writer = found.writeStream.format("parquet").option("path", sessions).option("checkpointLocation", checkpoint)
    query = writer.outputMode("append").trigger(availableNow=True).start()
    query.awaitTermination()


def end_stream(
    spark: SparkSession, source: str, schema: T.StructType, latest: _dt.datetime, gap: _dt.timedelta, lateness: _dt.timedelta, time: str = "ts"
) -> None:
    """Let the next run close all sessions: adds an event of no user, later than any that could still matter.

    For the end of a stream only, as events that land afterwards come too late.
    """
    row = tuple(latest + 2 * gap + lateness if f.name == time else None for f in schema.fields)
    nullable = T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])
    spark.createDataFrame([row], nullable).coalesce(1).write.mode("append").parquet(source)

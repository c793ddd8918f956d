"""Continuous raw-to-bronze ingestion with Structured Streaming.

CSV exports are picked up as they land in a folder, in order of arrival
(file modification time), and appended to bronze. The schema is declared,
so nothing is inferred and every micro-batch is a single map-only pass.

Exactly-once across stops and restarts comes from Spark itself:

* the file source records in the checkpoint which files each batch took, so
  a restart neither re-reads a loaded file nor skips a landed one;
* the Parquet file sink commits each batch's files to the table's
  ``_spark_metadata`` log, and readers of the table see committed batches
  only, so files of a batch that was cut off never appear.

Read the table by its folder (``spark.read.parquet(bronze)``), not through a
wildcard over its files: the folder read follows the commit log, a wildcard
would also pick up files of a cut-off batch.

Each batch's rows carry ``etl_processed_at`` = the batch's start time, which
Spark records with the batch and reuses if the batch is retried; batches run
in arrival order, so stamps never decrease from one file to a later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakelayers.operators.transforms import STAMP_COLUMN
from lakelayers.sources import csv, fs, parquet

# Spark's stream skips files this much older than the newest one seen. File
# dates may be wrong by decades, so the age is one that no date can reach.
MAX_FILE_AGE = "10000000d"


def raw_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    header: str | None = None,
    max_files_per_trigger: int | None = None,
    pattern: str = csv.DEFAULT_PATTERN,
    source_options: dict | None = None,
) -> DataFrame:
    """Typed, stamped rows of the CSV files landing in ``source``.

    ``header`` is the header line of the exports (by default the declared
    names joined by commas); lines equal to it and blank lines are not data.
    ``source_options`` go to the file source, e.g. ``cleanSource`` and
    ``sourceArchiveDir`` to move loaded exports away so that a landing
    folder that grows for years stays cheap to list.
    """
    names = [f.name for f in schema.fields]
    types = [f.dataType.simpleString() for f in schema.fields]
    if header is None:
        header = ",".join(names)
    reader = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("pathGlobFilter", pattern)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("latestFirst", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    for key, value in (source_options or {}).items():
        reader = reader.option(key, value)
    text = reader.load(source)
    rows = csv.typed_lines(csv.lines_of(text), header, names, types)
    return rows.drop(csv.FILE_COLUMN).withColumn(STAMP_COLUMN, F.current_timestamp())


def check_landed_headers(
    spark: SparkSession, source: str, header: str, pattern: str = csv.DEFAULT_PATTERN
) -> int:
    """Fail when a landed export's first line differs from ``header``.

    The stream binds fields by position to the declared layout, so a file in
    another layout would be loaded into the wrong columns. Only line 1 of
    each file is read (one small read per file). Returns the files checked.
    """
    if not fs.exists(spark, source):
        return 0
    try:
        files = csv.find_csv_files(spark, source, pattern=pattern)
    except FileNotFoundError:
        return 0
    for f in files:
        if f.header is not None and f.header != header:
            raise ValueError(
                f"landed file {f.display_name!r} has header {f.header!r}, expected {header!r}"
            )
    return len(files)


def start_raw_to_bronze(
    spark: SparkSession,
    source: str,
    bronze: str,
    checkpoint: str,
    schema: T.StructType,
    header: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    source_options: dict | None = None,
) -> StreamingQuery:
    """Start appending newly landed exports in ``source`` to the table at ``bronze``.

    ``checkpoint`` records progress; restarting with the same checkpoint
    continues where the last run stopped. With ``available_now`` the query
    loads everything that has landed and then stops (a scheduled run);
    otherwise it keeps running, triggering every ``processing_time``.

    A table that was written in batch is refused: once a stream writes to a
    folder, readers see only the files that streams have committed there.
    """
    parquet.check_stream_target(spark, bronze)
    rows = raw_stream(
        spark, source, schema, header, max_files_per_trigger, source_options=source_options
    )
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", bronze)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_raw_to_bronze_once(
    spark: SparkSession,
    source: str,
    bronze: str,
    checkpoint: str,
    schema: T.StructType,
    header: str | None = None,
    max_files_per_trigger: int | None = None,
    check_headers: bool = True,
) -> None:
    """Load everything landed so far and stop; errors of the stream are raised.

    With ``check_headers`` every landed export's header is compared with the
    declared one before the run starts, so a file in another layout stops the
    run instead of being loaded into the wrong columns.
    """
    if check_headers:
        names = [f.name for f in schema.fields]
        check_landed_headers(spark, source, header if header is not None else ",".join(names))
    q = start_raw_to_bronze(
        spark, source, bronze, checkpoint, schema, header, max_files_per_trigger, available_now=True
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()

"""Keep bronze in step with a landing folder: load only exports that are new or have changed.

Each export has a folder of its own in the table, which a changed export
replaces. A small table below ``_exports`` notes what has been loaded: Spark
does not read it as data, as its name begins with ``_``.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelayers.operators.transforms import STAMP_COLUMN, stamp
from lakelayers.sources import csv, fs

log = logging.getLogger("lakelayers.sync")

PATTERN = "*.{csv,csv.gz}"
NOTES = "name string, file string, size bigint, modified_ms bigint, content string, rows bigint"
NAME, FOLDER = "file_name", "export"


def folder_of(name: str) -> str:
    """The folder value of an export, whatever characters its name has."""
    return "x" + hashlib.md5(name.encode()).hexdigest()


def _notes(spark: SparkSession, bronze: str) -> tuple[int, dict[str, T.Row]]:
    """The number of the last complete notes, 0 if there are none, and what they hold by export."""
    root = f"{bronze.rstrip('/')}/_exports"
    done = [int(f.removeprefix("run-")) for f in fs.list_folders(spark, root) if f.startswith("run-") and fs.exists(spark, f"{root}/{f}/_SUCCESS")]
    if not done:
        return 0, {}
    return max(done), {r.name: r for r in spark.read.schema(NOTES).parquet(f"{root}/run-{max(done)}").collect()}


def _contents(spark: SparkSession, files: list[csv.CsvFile]) -> dict[str, tuple[str, int]]:
    """A digest of each file's header and lines, and how many are data; compression makes no difference."""
    line = F.xxhash64("line")
    digest = F.concat_ws(" ", F.count("*"), F.sum(line.cast("decimal(38, 0)")), F.bit_xor(line)).alias("digest")
    lines = csv.named_lines(spark, files).groupBy("file_name").agg(F.count_if("is_data").alias("n"), digest)
    found = {r.file_name: r for r in lines.collect()}
    header = lambda f: hashlib.md5((f.header or "").encode()).hexdigest()
    return {f.display_name: (f"{header(f)} {found[f.display_name].digest}", found[f.display_name].n) if f.display_name in found else (header(f), 0) for f in files}


def read_synced(spark: SparkSession, bronze: str, schema: T.StructType | str) -> DataFrame:
    """The table that :func:`sync_landing` keeps: the declared columns, the load stamp and ``file_name``."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    stored = T.StructType([*schema.fields, T.StructField(STAMP_COLUMN, T.TimestampType()), T.StructField(NAME, T.StringType())])
    return spark.read.schema(T.StructType([*stored.fields, T.StructField(FOLDER, T.StringType())])).parquet(bronze).drop(FOLDER)


def sync_landing(
    spark: SparkSession,
    source: str,
    bronze: str,
    schema: T.StructType | str,
    at: _dt.datetime | None = None,
    name_root: str | None = None,
    pattern: str = PATTERN,
    field_options: dict | None = None,
) -> dict[str, int]:
    """Load the exports of ``source`` that are new or changed since the last run; returns each one's rows.

    An export's rows replace those that it gave before and carry the stamp of
    this run; all other rows stay. ``a.csv`` and ``a.csv.gz`` are one export,
    named ``a.csv``; of both the file that landed last counts. A file with the
    size and time of its last load is not read again; one that only landed
    again with the same lines is read but not loaded. Exports that leave the
    folder keep their rows. Headers must fit ``schema``.

    A run that stops part-way is repeated by the next one: what it wrote is
    replaced and never doubled, as its notes are written last.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    run, known = _notes(spark, bronze)
    newest: dict[str, csv.CsvFile] = {}
    listed = csv.find_csv_files(spark, source, pattern=pattern, name_root=name_root, with_headers=False)
    for f in sorted(listed, key=lambda f: (f.entry.modified_ms, f.entry.name)):
        newest[f.display_name.removesuffix(".gz")] = f
    is_known = lambda n, f: n in known and (known[n].file, known[n].size, known[n].modified_ms) == (f.entry.name, f.entry.size, f.entry.modified_ms)
    touched = {n: f for n, f in newest.items() if not is_known(n, f)}
    if not touched:
        return {}
    headers = fs.read_first_lines(spark, [f.entry.location for f in touched.values()])
    touched = {n: dataclasses.replace(f, header=h) for (n, f), h in zip(touched.items(), headers, strict=True)}
    contents = _contents(spark, list(touched.values()))
    notes, rows = {n: tuple(r) for n, r in known.items()}, {}
    for n, f in touched.items():
        content, count = contents[f.display_name]
        if n not in known or known[n].content != content:
            rows[n] = count
        notes[n] = (n, f.entry.name, f.entry.size, f.entry.modified_ms, content, count)
    if rows:
        _load(spark, {n: touched[n] for n in rows}, rows, bronze, schema, at, field_options)
    for name, count in rows.items():
        log.info("loaded %d rows from %s", count, name)
    spark.createDataFrame(list(notes.values()), NOTES).coalesce(1).write.parquet(f"{bronze.rstrip('/')}/_exports/run-{run + 1}")
    return rows


def _load(spark, changed: dict[str, csv.CsvFile], rows: dict[str, int], bronze: str, schema, at, field_options) -> None:
    """Replace the folders of the changed exports."""
    files = list(changed.values())
    csv.check_layout(files, schema.fieldNames(), field_options)
    read = csv.read_csv_with_schema(spark, files, schema, field_options=field_options).with_file
    names = [(f.entry.encoded_name, n, folder_of(n)) for n, f in changed.items()]
    names = spark.createDataFrame(names, f"`{csv.FILE_COLUMN}` string, {NAME} string, {FOLDER} string")
    table = stamp(read, at).join(F.broadcast(names), csv.FILE_COLUMN).select(*schema.fieldNames(), STAMP_COLUMN, NAME, FOLDER)
    table.write.partitionBy(FOLDER).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(bronze)
    for name in (n for n in changed if not rows[n]):
        # No rows write no folder, so what such an export gave before is replaced here.
        table.drop(FOLDER).limit(0).write.mode("overwrite").parquet(f"{bronze.rstrip('/')}/{FOLDER}={folder_of(name)}")

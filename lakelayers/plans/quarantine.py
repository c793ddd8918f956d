"""Load raw exports with declared types and set malformed lines aside, with the reason."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelayers.functions import csv_types
from lakelayers.operators.transforms import stamp
from lakelayers.sources import csv, fs, parquet


def judged_lines(
    spark: SparkSession, files: list[csv.CsvFile], schema: T.StructType, field_options: dict | None = None
) -> DataFrame:
    """Each data line of ``files``: ``file_name``, ``line``, ``reason`` and its typed values as ``row``.

    ``reason`` is ``fields`` if the number of fields is not that of
    ``schema``, else ``type`` if a non-empty field does not read as its
    declared type, else NULL. NaN and infinite numbers do not read as one.
    ``files`` lie in one folder.
    """
    width = len(schema.fields)
    # Spark fills this column only for lines with another number of fields.
    options = {**csv.all_field_options(field_options), "columnNameOfCorruptRecord": "_broken"}
    ddl = ", ".join([f"_{i} STRING" for i in range(width)] + ["_broken STRING"])
    casts = [csv_types.cast_sql(f"_{i}", f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    unreadable = " OR ".join(f"(_{i} <> '' AND ({cast}) IS NULL)" for i, cast in enumerate(casts))
    # NaN and infinity read as doubles, but an export that holds them is faulty.
    for i, f in enumerate(schema.fields):
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            unreadable += f" OR coalesce(isnan({casts[i]}) OR abs({casts[i]}) = double('Infinity'), false)"
    values = [F.expr(cast).alias(f.name) for cast, f in zip(casts, schema.fields)]

    fields = csv.named_lines(spark, files).where("is_data").select("file_name", "line", F.from_csv("line", ddl, options).alias("_f"))
    return fields.select("file_name", "line", "_f.*").select(
        "file_name",
        "line",
        F.expr(f"CASE WHEN _broken IS NOT NULL THEN 'fields' WHEN {unreadable} THEN 'type' END").alias("reason"),
        F.struct(*values).alias("row"),
    )


def load_with_quarantine(
    spark: SparkSession,
    source: str,
    bronze: str,
    quarantine: str,
    schema: T.StructType | str,
    at: _dt.datetime | None = None,
    name_root: str | None = None,
    pattern: str = csv.DEFAULT_PATTERN,
    field_options: dict | None = None,
) -> DataFrame:
    """Replace ``bronze`` with the well-formed lines of ``source``, typed and
    stamped, and ``quarantine`` with the others (``file_name``, ``line``, ``reason``).

    Every data line goes to exactly one of them. A header that does not fit
    ``schema`` is refused before anything is written. Returns each file's
    ``rows_loaded`` and ``rows_set_aside``, counted when the result is used:
    the lines of each file, less those that the stored quarantine table holds.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    if fs.qualified_location(spark, bronze) == fs.qualified_location(spark, quarantine):
        raise ValueError("bronze and quarantine must be two tables")
    files = csv.find_csv_files(spark, source, pattern=pattern, name_root=name_root)
    csv.check_layout(files, schema.fieldNames(), field_options)
    lines = judged_lines(spark, files, schema, field_options)
    aside = lines.where("reason IS NOT NULL").select("file_name", "line", "reason")
    parquet.check_not_own_source(spark, aside, quarantine)
    parquet.write_parquet(stamp(lines.where("reason IS NULL").select("row.*"), at), bronze)
    parquet.write_parquet(aside, quarantine)

    counted = csv.named_lines(spark, files).where("is_data").select("file_name", F.lit(1).alias("lines"), F.lit(0).alias("bad"))
    aside = parquet.read_parquet(spark, quarantine).select("file_name", F.lit(0), F.lit(1))
    every_file = spark.createDataFrame([(f.display_name, 0, 0) for f in files], "file_name string, lines int, bad int")
    return counted.union(aside).union(every_file).groupBy("file_name").agg(
        (F.sum("lines") - F.sum("bad")).alias("rows_loaded"), F.sum("bad").alias("rows_set_aside")
    )

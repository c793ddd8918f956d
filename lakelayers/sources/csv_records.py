"""CSV records whose quoted values may hold line breaks, rebuilt across tasks.

A record may run over several physical lines while a quote is open, so a
line's place in a record depends on every quote before it in the file. Spark's
own multi-line reader therefore parses each file in one task; one large file
would then be one task. Here the file is split like any text input and the
records are rebuilt with windows and a small table:

1. Lines are read by the text source (split by Spark), each tagged with its
   split's start offset and its position in the scan.
2. A quote opens a value only at the start of a field, so what a line does to
   an open or closed quote is told from the line alone. One shuffle by (file,
   split) -- balanced, a split is at most one input partition -- and windows
   inside each split give every line its state and the start of its record,
   for a split that starts outside quotes and for one that starts inside. This
   table is written once to the session's shared checkpoint folder, which also
   fixes the line positions.
3. A table with one row per split carries the state at each split's start and
   the last record start before it, along each file in split order. It grows
   with the number of splits, not with the data, and is joined back.
4. A line starts a record when no quote is open before it. Lines of a
   one-line record are records already; only the lines of multi-line records
   are grouped by their record's start and joined in line order.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from lakelayers.sources import fs


FILE = "_source_file"


def _leaves_open(sep: str) -> str:
    """Pattern of a line that starts outside quotes and ends inside them."""
    other = f"[^{re.escape(sep)}]*+"
    inside = '"[^"]*+(?:""[^"]*+)*+'
    field = f'(?:{inside}"{other}|(?!"){other})'
    return f"^(?:{field}{re.escape(sep)})*+{inside}\\z"


def _lines(spark: SparkSession, locations: list[str], sep: str) -> DataFrame:
    text = spark.read.option("lineSep", "\n").text([fs.glob_literal(p) for p in locations])
    v = F.col("value")
    line = F.when(v.endswith("\r"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(v)
    return text.select(
        line.alias("line"),
        F.col("_metadata.file_name").alias(FILE),
        F.col("_metadata.file_block_start").alias("_blk"),
        F.monotonically_increasing_id().alias("_id"),
    ).select(
        "*",
        F.col("line").rlike(_leaves_open(sep)).cast("int").alias("_end0"),
        F.concat(F.lit('"'), "line").rlike(_leaves_open(sep)).cast("int").alias("_end1"),
    )


def _with_states(steps: DataFrame, order: WindowSpec) -> DataFrame:
    """Add the state before and after each step, 1 inside quotes and 0 outside.

    A step ends in ``_end0`` if it starts in 0 and in ``_end1`` if in 1. The
    result has ``_before0``, ``_after0`` for a first step that starts in 0,
    and ``_before1``, ``_after1`` for one that starts in 1. A step either sets
    the state, keeps it or flips it, so the state is what the last setting
    step left, flipped as often as steps have flipped it since.
    """
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    flips = steps.withColumn("_flips", F.sum(F.expr("int(_end0 = 1 AND _end1 = 0)")).over(upto))
    known = F.last(F.expr("CASE WHEN _end0 = _end1 THEN _end0 + _flips END"), ignorenulls=True).over(upto)
    after = flips.withColumn("_set", known)
    for s in (0, 1):
        after = after.withColumn(f"_after{s}", (F.coalesce("_set", F.lit(s)) + F.col("_flips")) % 2)
    for s in (0, 1):
        after = after.withColumn(f"_before{s}", F.lag(f"_after{s}", 1, s).over(order))
    return after.drop("_flips", "_set")


def walk_lines(spark: SparkSession, locations: list[str], sep: str = ",") -> str:
    """Tag every line with where its record starts, for either state at its
    split's start, and write the result once; returns its location.

    One shuffle by (file, split) and one sort by scan position; the windows
    then run inside each split. The written table fixes each line's position
    for everything that follows (positions come from the scan and would not
    be stable across recomputation).
    """
    in_split = Window.partitionBy(FILE, "_blk").orderBy("_id")
    upto = in_split.rowsBetween(Window.unboundedPreceding, 0)
    whole = in_split.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    walked = _with_states(_lines(spark, locations, sep), in_split)
    for s in (0, 1):
        start = F.when(F.col(f"_before{s}") == 0, F.col("_id"))
        walked = walked.withColumns(
            {
                f"_key{s}": F.last(start, ignorenulls=True).over(upto),
                f"_last{s}": F.last(start, ignorenulls=True).over(whole),
                f"_split_end{s}": F.last(f"_after{s}").over(whole),
            }
        )
    target = fs.new_scratch_folder(spark, "csv-lines")
    walked.write.parquet(target)
    return target


def records(spark: SparkSession, locations: list[str], sep: str = ",") -> DataFrame:
    """One row per CSV record of the files: ``_source_file`` and ``line`` (the record text).

    Record text joins its physical lines with ``\\n``; a ``\\r`` before a line
    break is dropped. Records are not filtered (blank and header records stay).
    A file that ends inside quotes is a ``ValueError``.
    """
    walked = spark.read.parquet(walk_lines(spark, locations, sep))

    # One row per split: the state at its start and the last record start
    # before it, along each file in split order.
    along = Window.partitionBy(FILE).orderBy("_blk")
    prior = along.rowsBetween(Window.unboundedPreceding, -1)
    splits = walked.select(
        FILE, "_blk", "_last0", "_last1", F.col("_split_end0").alias("_end0"), F.col("_split_end1").alias("_end1")
    ).distinct()
    splits = _with_states(splits, along)
    unclosed = splits.groupBy(FILE).agg(F.max_by("_after0", "_blk").alias("open")).where("open = 1").first()
    if unclosed:
        raise ValueError(f"{unclosed[FILE]} ends inside a quoted value")
    last_start = F.when(F.col("_before0") == 0, F.col("_last0")).otherwise(F.col("_last1"))
    splits = splits.withColumn("_last_start", last_start).select(
        FILE, "_blk", F.col("_before0").alias("_inside"), F.last("_last_start", ignorenulls=True).over(prior).alias("_carry")
    )

    placed = walked.join(splits, [FILE, "_blk"])
    one = "IF(_inside = 0, _before0 = 0 AND _after0 = 0, _before1 = 0 AND _after1 = 0)"
    key = "coalesce(IF(_inside = 0, _key0, _key1), _carry)"
    placed = placed.select(FILE, "_blk", "_id", "line", F.expr(one).alias("_one"), F.expr(key).alias("_key"))
    single = placed.where("_one").select(FILE, "line")
    multi = (
        placed.where("NOT _one")
        .groupBy(FILE, "_key")
        .agg(F.expr("listagg(line, '\\n') WITHIN GROUP (ORDER BY _blk, _id)").alias("line"))
        .select(FILE, "line")
    )
    return single.unionByName(multi)

"""Prepare a text corpus for training: five stages, each on what the last one kept.

Toxic documents go, one document of each group of near-duplicates stays,
repeated passages and benchmark text are cut out, and the rest is packed into
token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.llm import decontamination, packing, repeats, simhash, toxicity
from lakelayers.llm.texts import written
from lakelayers.sources import fs

ROW = "row key"


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that score below 0.5, by a model of all labelled ones."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    field = toxicity.train(toxicity.labelled_sample(docs, labels, "doc_id", "text", "toxic"))
    return toxicity.score(docs, "doc_id", "text", field, keep=docs.columns).where("score < 0.5").select(docs.columns)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """A stored copy of ``docs`` with a key of its own for each row, as ids may repeat or be null."""
    return written(docs.withColumn(ROW, F.monotonically_increasing_id()))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One row of each group of near-duplicates: the first by id, those without an id last."""
    rows = with_row_keys(docs)
    groups = simhash.near_duplicates(rows, ROW, "text", words=3, max_distance=3).join(rows.select(ROW, "doc_id"), ROW)
    order = F.struct(F.col("doc_id").isNull().alias("no id"), "doc_id", ROW)
    firsts = groups.groupBy("component_id").agg(F.min(order).alias("first")).select(F.col("first")[ROW].alias(ROW))
    return rows.join(firsts, ROW, "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of 200 bytes that occur again.

    A cut may fall inside a character; what is left of it goes too. Documents
    of which nothing is left go.
    """
    found = repeats.remove_repeats(with_row_keys(docs), ROW, "text", length=200, keep=docs.columns)
    text = F.when(F.size("spans") == 0, F.col("text")).otherwise(F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", ""))
    left = found.where((F.size("spans") == 0) | (F.octet_length("kept") > 0))
    return with_text(left, text, docs.columns)


def cut_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the passages that they share with benchmark items."""
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    left = decontamination.remove(docs, benchmark, "doc_id", "text", "item_id", "text", window=10)
    return with_text(left, F.col("text"), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token sequences of at most 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(docs, "doc_id", "text", tokenizer, longest=1024, end_id=0)


def with_text(docs: DataFrame, text, columns: list[str]) -> DataFrame:
    """``docs`` with a new text, and its length where that is a column."""
    changed = docs.withColumn("text", text)
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", cut_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents; each one's result is stored before the next."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        folder = fs.new_scratch_folder(spark, name)
        stage(spark, docs, tables).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs

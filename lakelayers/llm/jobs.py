"""The text operators over a folder of tables, with production parameters.

Every function takes ``(spark, tables)``, reads whole tables and returns one
row for each of their rows unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.llm import decontamination, language, licenses, packing, pitman_yor, recompression, repeats, simhash, toxicity
from lakelayers.llm.texts import fold


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near-duplicates."""
    found = simhash.near_duplicates(documents(spark, tables), "doc_id", "text", words=3, max_distance=3)
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return found.select("doc_id", fingerprint, "component_id")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's sequences of at most 1024 tokens; ids as a checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    made = packing.pack(documents(spark, tables), "doc_id", "text", tokenizer, longest=1024, end_id=0)
    checksum = F.crc32("ids").alias("ids_crc32")
    return made.select("doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset")


def benchmark_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's words that also stand in a benchmark item, ten in a row."""
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    found = decontamination.scan(documents(spark, tables), benchmark, "doc_id", "text", "item_id", "text", window=10)
    return found.select(
        "doc_id",
        "n_words",
        decontamination.hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's toxicity, learned from the labels of four folds in five."""
    docs, labels = documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet")
    sample = toxicity.labelled_sample(docs, labels.where(fold("doc_id") != 0), "doc_id", "text", "toxic")
    found = toxicity.score(docs, "doc_id", "text", toxicity.train(sample))
    return found.select(
        "doc_id",
        (fold("doc_id") == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's language, learned from four folds in five."""
    docs = documents(spark, tables)
    network = language.train(language.labelled_sample(docs.where(fold("doc_id") != 0), "text", "lang"))
    found = language.predict(docs, "doc_id", "text", network)
    return found.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "lang_pred", "score")


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """The licence notices in the documents, one row for each line that is one."""
    return licenses.find_notices(documents(spark, tables), "doc_id", "text")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Each document without the bytes of passages that occur again; what is left as a digest."""
    found = repeats.remove_repeats(documents(spark, tables), "doc_id", "text", length=200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed")
    return found.select(
        "doc_id", "n_bytes", removed, F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's log10 probability, by a model of four folds in five."""
    docs = documents(spark, tables)
    learned = fold("doc_id") != 1
    model, seating = pitman_yor.train(docs.where(learned), "text")
    found = pitman_yor.score(docs, "doc_id", "text", model, seating, learned)
    return found.select(
        "doc_id",
        (fold("doc_id") == 1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def later_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Each document without passages of 50 words that an earlier one holds; what is left as a digest."""
    found = recompression.remove_later_copies(documents(spark, tables), "doc_id", "text", length=50)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed")
    return found.select("doc_id", "n_words", removed, F.sha2("kept", 256).alias("kept_sha256"))

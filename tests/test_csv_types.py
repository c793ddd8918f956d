from pyspark.sql import functions as F

from lakelayers.functions import csv_types as ct


def classes(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(ct.value_class("v")).collect()]


def test_value_classes(spark):
    values = [None, "7", "-12", "+3", "2147483647", "2147483648", "9223372036854775807",
              "9223372036854775808", "2.50", "1e5", "NaN", "2025-01-02 03:04:05",
              "2025-02-30 03:04:05", "2025-01-02", " 5", "N", "NA", ""]
    b = ct.CLASS_BITS
    assert classes(spark, values) == [
        0, b["int"], b["int"], b["int"], b["int"], b["bigint"], b["bigint"],
        b["double"], b["double"], b["double"], b["double"], b["timestamp"],
        b["string"], b["string"], b["double"], b["string"], b["string"], b["string"],
    ]


def test_type_from_mask_and_combine():
    b = ct.CLASS_BITS
    assert ct.type_from_mask(0) is None
    assert ct.type_from_mask(b["int"]) == "int"
    assert ct.type_from_mask(b["int"] | b["bigint"]) == "bigint"
    assert ct.type_from_mask(b["int"] | b["double"]) == "double"
    assert ct.type_from_mask(b["timestamp"]) == "timestamp"
    assert ct.type_from_mask(b["timestamp"] | b["int"]) == "string"
    assert ct.type_from_mask(b["string"] | b["int"]) == "string"
    assert ct.combine(None, "int") == "int"
    assert ct.combine("int", "bigint") == "bigint"
    assert ct.combine("bigint", "double") == "double"
    assert ct.combine("double", "string") == "string"
    assert ct.combine("timestamp", "timestamp") == "timestamp"
    assert ct.resolved(None) == "string"


def test_casts_agree_with_classes(spark):
    df = spark.createDataFrame([("12", "2.5", "2025-01-02 03:04:05", "x")], "a string, b string, c string, d string")
    row = df.select(
        ct.cast_text("a", "int").alias("a"),
        ct.cast_text("b", "double").alias("b"),
        ct.cast_text("c", "timestamp").alias("c"),
        ct.cast_text("d", "int").alias("d"),
        F.unix_timestamp(ct.cast_text("c", "timestamp")).alias("epoch"),
    ).collect()[0]
    assert row["a"] == 12 and row["b"] == 2.5 and row["d"] is None
    # The text is read as UTC whatever the session time zone is.
    assert row["epoch"] == 1735787045


def test_declared_integer_cast_matches_plain_integers(spark):
    values = ["7", "-12", "+3", " 5", "5 ", "5.0", ".5", "1e3", "5-5", "+", "-", "NA", "", None, "2147483648"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(ct.cast_text("v", "int")).collect()]
    assert got == [7, -12, 3, None, None, None, None, None, None, None, None, None, None, None, None]
    got_big = [r[0] for r in df.select(ct.cast_text("v", "bigint")).collect()]
    assert got_big[-1] == 2147483648 and got_big[:3] == [7, -12, 3]

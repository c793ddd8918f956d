import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakelayers.operators import transforms as tr

# The ratio edge cases: zero and missing divisors, a missing numerator, a
# negative fare and a repeated row.
TRIPS = [
    (1, 2.5, 1, "N", 10.0),
    (2, 0.0, 1, "N", 5.0),
    (3, 0.0, 2, "Y", 0.0),
    (4, None, 1, "N", 7.5),
    (5, 4.0, 1, None, None),
    (6, 2.0, 5, "N", -6.0),
    (7, 3.0, 1, "N", 10.0),
    (7, 3.0, 1, "N", 10.0),
]
SCHEMA = "trip_ref int, trip_distance double, RateCodeID int, store_and_fwd_flag string, fare_amount double"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_ratio_edge_cases(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame(TRIPS, SCHEMA)
        out = tr.with_ratio(df, "Fare per mile", "fare_amount", "trip_distance")
        got = [r[0] for r in out.orderBy("trip_ref").select("`Fare per mile`").collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert got == [4.0, None, None, None, None, -3.0, 10.0 / 3.0, 10.0 / 3.0]
    assert out.columns[-1] == "Fare per mile"


def test_ratio_of_text_columns(spark):
    df = spark.createDataFrame([("10", "4"), ("abc", "2"), ("3", "x")], "a string, b string")
    assert [r[0] for r in tr.with_ratio(df, "r", "a", "b").select("r").collect()] == [2.5, None, None]


def test_ratio_missing_column(spark):
    df = spark.createDataFrame(TRIPS, SCHEMA).drop("trip_distance")
    with pytest.raises(ValueError, match="trip_distance"):
        tr.with_ratio(df, "r", "fare_amount", "trip_distance")


def test_drop_columns_ignores_case_and_absent(spark):
    df = spark.createDataFrame(TRIPS, SCHEMA.replace("RateCodeID", "RatecodeID"))
    out = tr.drop_columns(df, "RateCodeID", "store_and_fwd_flag", "not_there")
    assert out.columns == ["trip_ref", "trip_distance", "fare_amount"]
    assert out.count() == 8


def test_stamp_appends_then_replaces_in_place(spark):
    df = spark.createDataFrame(TRIPS, SCHEMA)
    t1 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    once = tr.stamp(df, t1)
    assert once.columns[-1] == "etl_processed_at"
    twice = tr.with_ratio(tr.stamp(once, t2), "r", "fare_amount", "trip_distance")
    twice = tr.stamp(twice, t2)
    assert twice.columns[-2:] == ["etl_processed_at", "r"]
    epochs = {r[0] for r in twice.select(F.unix_timestamp("etl_processed_at")).collect()}
    assert epochs == {int(t2.timestamp())}


def test_stamp_without_time_is_one_value(spark):
    df = spark.range(0, 1000, numPartitions=8)
    out = tr.stamp(df)
    first = out.select("etl_processed_at").distinct().collect()
    second = out.select("etl_processed_at").distinct().collect()
    assert len(first) == 1 and first == second

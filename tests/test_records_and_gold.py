import datetime as dt
from decimal import Decimal

from lakelayers.operators import records
from lakelayers.plans import gold

NAN = float("nan")


def test_latest_loads_keeps_each_record_once_per_copy(spark):
    rows = [
        (1, 0.0, 10), (1, -0.0, 20), (1, 0.0, 20),  # reloaded: both rows of the later load stay
        (None, NAN, 10), (None, NAN, 20),  # missing values agree
        (2, 1.0, 10), (2, 1.0, 10),  # repeated within one load
        (3, 1.0, None),
    ]
    df = spark.createDataFrame(rows, "id int, `a.b` double, loaded int")
    kept = records.latest_loads(df, "loaded")
    want = ["(1, -0.0, 20)", "(1, 0.0, 20)", "(2, 1.0, 10)", "(2, 1.0, 10)", "(3, 1.0, None)", "(None, nan, 20)"]
    assert sorted(str(tuple(r)) for r in kept.collect()) == want
    assert records.latest_loads(kept, "loaded").count() == len(want)
    assert records.latest_loads(df.limit(0), "loaded").count() == 0


def test_count_differences(spark):
    schema = "id int, v double, other string"
    left = spark.createDataFrame([(1, NAN, "a"), (2, 0.0, "a"), (2, 0.0, "a"), (3, None, "a"), (4, 1.0, "a")], schema)
    right = spark.createDataFrame([(1, NAN, "b"), (2, -0.0, "b"), (3, None, "b"), (4, 1.5, "b")], schema)
    found = records.count_differences(left, right, ["id", "v"])
    assert sorted(tuple(r) for r in found.collect()) == [(2, 0.0, 2, 1), (4, 1.0, 1, 0), (4, 1.5, 0, 1)]
    assert records.count_differences(left, left, ["id", "v"]).count() == 0


def test_gold_counts_every_trip(spark, tmp):
    late = dt.datetime(2025, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    rows = [
        (late, 7, 1.005, 3.0), (late, 7, -0.5, 1.0), (late, 7, NAN, 1.0), (late, 7, float("inf"), 9.0), (late, 7, None, NAN),
        (late, None, None, None),
        (None, 7, 2.5, 4.0),
    ]
    silver = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp, PULocationID int, total_amount double, fare_per_mile double")
    silver.write.parquet(f"{tmp}/silver")
    spark.range(3).write.parquet(f"{tmp}/gold")
    day = dt.date(2025, 1, 1)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        stored = gold.silver_to_gold(spark, f"{tmp}/silver", f"{tmp}/gold").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {tuple(r) for r in stored} == {
        (day, 7, 5, Decimal("0.51"), 2.0), (day, None, 1, Decimal("0.00"), None), (None, 7, 1, Decimal("2.50"), 4.0)
    }

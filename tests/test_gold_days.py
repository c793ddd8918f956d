import datetime as dt
import os

from lakelayers.plans import gold
from lakelayers.sources import parquet

COLUMNS = "tpep_pickup_datetime timestamp, PULocationID int, total_amount double, fare_per_mile double, note string, etl_processed_at timestamp"
DAY = dt.datetime(2025, 3, 1, 12)
OLD, NEW = dt.datetime(2025, 7, 1), dt.datetime(2025, 7, 2)


def trip(days, zone, amount, note="x", stamp=OLD):
    return (None if days is None else DAY + dt.timedelta(days=days), zone, amount, amount and amount / 2, note, stamp)


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def refresh(spark, tmp, rows, at):
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.mode("overwrite").parquet(f"{tmp}/silver")
    written = gold.refresh_days(spark, f"{tmp}/silver", f"{tmp}/gold", at)
    found = gold.read_days(spark, f"{tmp}/gold")
    full = gold.daily_zone_totals(parquet.read_parquet(spark, f"{tmp}/silver"))
    assert sorted(map(str, found.drop("refreshed_at").collect())) == sorted(map(str, full.collect()))
    return written, {r.pickup_date: r.refreshed_at for r in found.collect()}


def test_only_changed_days_are_written(spark, tmp):
    rows = [trip(0, 1, 5.0), trip(0, None, 7.0), trip(1, 1, 5.0), trip(1, 1, 5.0), trip(2, 3, None), trip(None, 4, 1.0)]
    first, second, third = (DAY.date() + dt.timedelta(days=i) for i in range(3))
    written, _ = refresh(spark, tmp, rows, OLD)
    assert written == [None, first, second, third]
    before = files(f"{tmp}/gold")
    restamped = [(*r[:-1], NEW) for r in reversed(rows)]
    assert refresh(spark, tmp, restamped, NEW)[0] == [] and files(f"{tmp}/gold") == before
    # One more equal row, a day that is gone, a changed column that no total shows, and a new trip without a time.
    rows = [rows[0], trip(0, None, 7.0, None), *rows[2:4], rows[2], trip(None, 4, 1.0), trip(None, 4, 1.0)]
    written, stamps = refresh(spark, tmp, rows, NEW)
    assert written == [None, first, second, third] and set(stamps) == {None, first, second}
    written, stamps = refresh(spark, tmp, [*rows, trip(5, 1, 1.0)], OLD)
    assert written == [first + dt.timedelta(days=5)] and stamps[first] == NEW
    assert refresh(spark, tmp, [*rows, trip(5, 1, 1.0), trip(2, 1, 1.0)], NEW)[0] == [third]


def test_no_rows_at_all(spark, tmp):
    assert refresh(spark, tmp, [trip(0, 1, 1.0)], OLD)[0] == [DAY.date()]
    assert refresh(spark, tmp, [], NEW) == ([DAY.date()], {})
    assert refresh(spark, tmp, [], NEW) == ([], {})

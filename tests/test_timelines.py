import datetime as dt
import random

from pyspark.sql import functions as F

from lakelayers.operators import timelines

START = dt.datetime(2025, 1, 1)


def test_running_values_cross_days_and_keep_ties_together(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", None]), START + dt.timedelta(hours=rng.randrange(-50, 50)), rng.choice([None, 1, 2, -3])) for i in range(200)]
    df = spark.createDataFrame(rows, "i int, g string, at timestamp, n long")
    for largest, best in ((False, sum), (True, max)):
        found = {r.i: r.n for r in timelines.running(df, ["g"], "at", "n", largest).collect()}
        for i, g, at, _ in rows:
            values = [n for _, h, t, n in rows if h == g and t <= at and n is not None]
            assert found[i] == (best(values) if values else None)


def test_latest_event_up_to_each_row(spark):
    day = lambda n: START + dt.timedelta(days=n)
    events = spark.createDataFrame([("a", day(1), 5.0), ("a", day(1), 7.0), ("a", day(9), 1.0), (None, day(0), 3.0)], "g string, t timestamp, v double")
    rows = spark.createDataFrame([(1, "a", day(0)), (2, "a", day(1)), (3, "a", day(8)), (4, "b", day(8)), (5, None, day(8)), (6, "a", None)], "i int, g string, at timestamp")
    found = timelines.latest_before(rows, events.select("g", F.struct("t", "v").alias("event")), ["g"], "at", "event")
    assert {r.i: r.event and r.event.v for r in found.collect()} == {1: None, 2: 7.0, 3: 7.0, 4: None, 5: None, 6: None}


def test_no_rows(spark):
    trips = spark.createDataFrame([], "g string, a timestamp, b timestamp")
    assert timelines.on_road(trips, ["g"], "a", "b", "n").count() == 0

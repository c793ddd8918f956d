import datetime as dt
import random

from pyspark.sql import types as T

from lakelayers.sources import parquet
from lakelayers.streaming import sessions

KINDS = {"event_id": T.LongType(), "user_id": T.LongType(), "ts": T.TimestampType(), "kind": T.StringType()}
SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in KINDS.items()])
GAP, LATENESS, START = dt.timedelta(hours=1), dt.timedelta(days=9), dt.datetime(2025, 1, 1)


def brute(rows):
    by_user = {}
    for _, user, ts, _ in set(rows):
        if user is not None and ts is not None:
            by_user.setdefault(user, []).append(ts)
    for user, times in by_user.items():
        times.sort()
        starts = [0] + [i for i in range(1, len(times)) if times[i] - times[i - 1] >= GAP] + [len(times)]
        yield from ((user, times[a], times[b - 1], b - a) for a, b in zip(starts, starts[1:], strict=False))


def made():
    rng = random.Random(5)
    minutes = [rng.randrange(0, 60 * 24 * 3, 20) for _ in range(120)]
    rows = [(i, rng.choice([1, 2, 3, None]), rng.choice([START + dt.timedelta(minutes=m)] * 9 + [None]), None) for i, m in enumerate(minutes)]
    rows += [(900, 9, START, "a"), (901, 9, START + GAP, "a"), (902, 9, START + 2 * GAP - dt.timedelta(microseconds=1), "a"), *rows[:30]]
    rng.shuffle(rows)
    return rows


def test_stream_in_any_order_with_stops(spark, tmp):
    rows = made()
    options = (SCHEMA, GAP, LATENESS)
    for part in range(4):
        spark.createDataFrame(rows[part::4], SCHEMA).coalesce(2).write.mode("append").parquet(f"{tmp}/in")
        if part != 1:
            sessions.run_sessions_once(spark, f"{tmp}/in", f"{tmp}/out", f"{tmp}/state", *options, max_files_per_trigger=1)
    sessions.end_stream(spark, f"{tmp}/in", SCHEMA, max(r[2] for r in rows if r[2]), GAP, LATENESS)
    for _ in range(2):
        sessions.run_sessions_once(spark, f"{tmp}/in", f"{tmp}/out", f"{tmp}/state", *options)
        found = parquet.read_parquet(spark, f"{tmp}/out").collect()
        assert sorted(map(tuple, found)) == sorted(brute(rows))


def test_table_gives_the_same(spark):
    rows = made()
    found = sessions.sessions_of(spark.createDataFrame(rows, SCHEMA), "user_id", "ts", GAP, LATENESS).collect()
    assert sorted(map(tuple, found)) == sorted(brute(rows))

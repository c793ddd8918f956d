import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lakelayers.operators import keys


def brute(rows, names):
    same = lambda v: "nan" if isinstance(v, float) and math.isnan(v) else v + 0.0 if isinstance(v, float) else v
    records = {tuple(map(same, r)) for r in rows}
    for size in range(1, len(names) + 1):
        found = {(",".join(names[i] for i in s), size) for s in combinations(range(len(names)), size) if len({tuple(r[i] for i in s) for r in records}) == len(records)}
        if found and records:
            return found
    return set()


@pytest.mark.parametrize("seed", range(4))
def test_agrees_with_trying_all_sets(spark, monkeypatch, seed):
    monkeypatch.setattr(keys, "BATCH", 3)
    monkeypatch.setattr(keys, "PAIRS", 2)
    rng = random.Random(seed)
    names = ["a", "B b", "c", "d`", "e", "f"]
    value = [lambda: rng.choice([None, 1, 2, 3]), lambda: rng.choice(["x", "X", "x ", None]), lambda: rng.choice([0.0, -0.0, math.nan, 1.5])]
    rows = [tuple(value[i % 3]() for i in range(6)) for _ in range([3, 12, 40, 150][seed])]
    df = spark.createDataFrame(rows + rows[:5], "a int, `B b` string, c double, `d``` int, e string, f double")
    assert set(map(tuple, keys.smallest_keys(df).collect())) == brute(rows, names)


def test_one_record_and_none(spark):
    df = spark.createDataFrame([(1, None), (1, None)], "a int, b string")
    assert sorted(map(tuple, keys.smallest_keys(df).collect())) == [("a", 1), ("b", 1)]
    assert keys.smallest_keys(df.limit(0)).count() == 0
    assert sorted(map(tuple, keys.smallest_keys(df, ["b"]).collect())) == [("b", 1)]


def test_shuffles_less_than_the_table(spark):
    row = [F.sha2(F.concat(F.lit(f"{i} "), F.col("id").cast("string")), 512).alias(f"c{i}") for i in range(12)]
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: sum(f.length() for f in (found.apply(i) for found in [files.getAllFiles()] for i in range(found.size())) if "shuffle" in f.getName())
    before = shuffled()
    assert keys.smallest_keys(spark.range(20_000).select(row)).count() == 12
    assert shuffled() - before < 20_000 * 12 * 128

"""Matching columns by content."""

import datetime as dt
import itertools
import random

import numpy as np

from lakelayers.operators.matching import assign, match_columns

COLUMNS = "started timestamp, ended timestamp, zone int, fare double, total double, flag string, note string"


def trips(rng, month, count=400):
    rows = []
    for _ in range(count):
        start = dt.datetime(2025, month, rng.randint(1, 28), rng.choice([7, 8, 9, 17, 18]), rng.randint(0, 59))
        fare = round(rng.uniform(4, 60), 2)
        end = start + dt.timedelta(minutes=rng.randint(3, 50))
        rows.append((start, end, rng.randint(100, 260), fare, fare + 3.5, rng.choice("NNNY"), None))
    return rows


def test_renamed_and_reordered_columns_are_matched(spark):
    rng = random.Random(3)
    known = spark.createDataFrame(trips(rng, 1), COLUMNS)
    order = [4, 1, 6, 5, 0, 3, 2]
    later = spark.createDataFrame(trips(rng, 5), COLUMNS)
    unknown = later.select(*[later[known.columns[i]].alias("field") if i < 2 else later[known.columns[i]].alias(f"f{i}") for i in order])
    found = match_columns(unknown, known).collect()
    assert [r.matches for r in found] == [known.columns[i] if i != 6 else None for i in order]
    assert all(r.similarity is None or 0.8 < r.similarity <= 1 for r in found)


def test_columns_of_another_kind_and_empty_tables_match_nothing(spark):
    known = spark.createDataFrame([(1.0, float("nan")), (2.0, None)], "a double, b double")
    other = spark.createDataFrame([("1.0", 900.0)], "a string, b double")
    assert [r.matches for r in match_columns(other, known).collect()] == [None, None]
    assert [r.matches for r in match_columns(known.limit(0), known).collect()] == [None, None]


def test_assignment_is_the_cheapest_of_all():
    rng = np.random.default_rng(5)
    for rows, columns in [(1, 1), (3, 3), (4, 6), (5, 5), (5, 7)] * 6:
        costs = rng.integers(-5, 6, (rows, columns)) / 4
        total = lambda chosen: sum(costs[i, c] for i, c in enumerate(chosen))
        chosen = assign(costs)
        assert len(set(chosen)) == rows
        assert total(chosen) == min(total(p) for p in itertools.permutations(range(columns), rows))

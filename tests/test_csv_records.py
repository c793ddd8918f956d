import csv as pycsv
import io
import random

import pytest

from filetools import write
from lakelayers.sources import csv, csv_records


def _python_records(text):
    """The records of a whole file by Python's own CSV reader (the brute force)."""
    return [row for row in pycsv.reader(io.StringIO(text, newline=""))]


def _file_text(seed=7, n=300):
    rnd = random.Random(seed)
    rows = ["id,note,amount"]
    for i in range(n):
        kind = rnd.random()
        if kind < 0.15:
            # A value spanning several lines, some long enough to cross splits.
            note = '"' + "\n".join(f"part {j} of {i}" for j in range(rnd.randint(2, 40))) + '"'
        elif kind < 0.25:
            note = '"quoted ""word"" here"'
        elif kind < 0.3:
            note = ""
        elif kind < 0.4:
            note = f'{i}" pipe'
        else:
            note = f"plain {i}"
        rows.append(f"{i},{note},{rnd.randint(0, 999) / 10}")
        if rnd.random() < 0.05:
            rows.append("")
    return "\n".join(rows) + "\n"


def test_records_rebuilt_across_tiny_splits(spark, tmp):
    text = _file_text()
    path = write(f"{tmp}/m/notes.csv", text)
    want = [r for r in _python_records(text)[1:] if r]
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        recs = csv_records.records(spark, [path])
        n_splits = spark.read.text(path).rdd.getNumPartitions()
        read = csv.read_csv_multiline(spark, path)
        got = read.data.collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert n_splits > 20
    # Every record, blank ones included, comes out once.
    assert recs.count() == len(_python_records(text))
    assert read.types == ["int", "string", "double"]
    assert sorted((int(r[0]), r[1] or None, float(r[2])) for r in want) == sorted(
        (r["id"], r["note"], r["amount"]) for r in got
    )


def test_file_that_ends_inside_quotes_is_named(spark, tmp):
    path = write(f"{tmp}/m/cut.csv", 'id,note\n1,5" pipe\n2,"never closed\n3,x\n')
    with pytest.raises(ValueError, match="cut.csv ends inside"):
        csv.read_csv_multiline(spark, path)

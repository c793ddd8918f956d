"""Ordinary but awkward inputs: odd paths, marks, codes, dates and subfolders."""

import os

import pytest
from lakelayers.plans.taxi_layouts import CURRENT_LAYOUT
from lakelayers.sources import csv, fs, parquet
from lakelayers.streaming import ingest


def put(path, data, date=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(data)
    if date is not None:
        os.utime(path, (date, date))


def test_checking_many_inputs_is_quick(spark, tmp):
    import time

    files = [f"file:///data/in%20{i}.parquet" for i in range(20_000)]
    start = time.time()
    assert fs.first_inside(spark, files, tmp) is None and time.time() - start < 1
    assert fs.first_inside(spark, files, "/data") == "file:/data/in 0.parquet"


def test_byte_order_mark_and_codes(spark, tmp):
    put(f"{tmp}/in/a.csv", "﻿id,code,size\n1,12D,1.5\n2,14F,-inf\n".encode())
    data = csv.read_csv_folder(spark, f"{tmp}/in").data
    assert [t for c, t in data.dtypes if c in ("id", "code", "size")] == ["int", "string", "double"]
    assert sorted((r.id, r.code) for r in data.collect()) == [(1, "12D"), (2, "14F")]


def test_subfolders_named_like_partitions_are_not_loaded(spark, tmp):
    put(f"{tmp}/in/year=2024/b.csv", b"id\n2\n")
    with pytest.raises(FileNotFoundError):
        csv.find_csv_files(spark, f"{tmp}/in")
    put(f"{tmp}/in/a.csv", b"id\n1\n")
    assert [r.id for r in csv.read_csv_folder(spark, f"{tmp}/in").data.collect()] == [1]


def test_made_up_names_do_not_collide():
    assert csv.header_names("a,a,a0") == ["a0_", "a1", "a0"]
    assert csv.header_names("a,A,,b") == ["a0", "A1", "_c2", "b"]


def trips(day):
    names = [f.name for f in CURRENT_LAYOUT.fields]
    return (",".join(names) + f"\n1,2025-01-0{day} 00:00:00" + "," * (len(names) - 2) + "\n").encode()


def test_stream_takes_a_file_with_a_very_old_date(spark, tmp):
    for day, date in ((1, None), (2, 315_532_800)):
        put(f"{tmp}/in/{day}.csv", trips(day), date)
        ingest.run_raw_to_bronze_once(spark, f"{tmp}/in", f"{tmp}/bronze", f"{tmp}/progress", CURRENT_LAYOUT)
    assert spark.read.parquet(f"{tmp}/bronze").count() == 2


def test_scratch_folder_must_be_shared_on_a_cluster():
    class Session:
        """Stands in for a session on a cluster without a checkpoint folder."""

        class conf:
            get = staticmethod(lambda *_: None)

        class sparkContext:
            master = "yarn"
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        fs.scratch_root(Session)

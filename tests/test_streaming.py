import os
import shutil

from pyspark.sql import functions as F

from filetools import write
from lakelayers.plans.taxi_layouts import header_of
from lakelayers.sources import parquet
from lakelayers.streaming import ingest
from pyspark.sql import types as T

LAYOUT = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])
HEADER = header_of(LAYOUT)


def land(tmp, name, lines, mtime):
    path = write(f"{tmp}/staged/{name}", "\n".join([HEADER] + lines) + "\n")
    os.makedirs(f"{tmp}/landing", exist_ok=True)
    target = f"{tmp}/landing/{name}"
    shutil.copy(path, target)
    os.utime(target, (mtime, mtime))


def test_stream_loads_each_file_once_across_restarts(spark, tmp):
    bronze, ckpt = f"{tmp}/bronze", f"{tmp}/ckpt"
    land(tmp, "a.csv", ["1,x", "2,y", "", HEADER], 1_000_000)
    land(tmp, "b.csv", ["3,z"], 2_000_000)
    ingest.run_raw_to_bronze_once(spark, f"{tmp}/landing", bronze, ckpt, LAYOUT, max_files_per_trigger=1)
    land(tmp, "c late.csv", ["4,w", "4,w"], 3_000_000)
    write(f"{tmp}/landing/notes.txt", "not an export\n")
    ingest.run_raw_to_bronze_once(spark, f"{tmp}/landing", bronze, ckpt, LAYOUT, max_files_per_trigger=1)
    # A run with nothing new changes nothing.
    ingest.run_raw_to_bronze_once(spark, f"{tmp}/landing", bronze, ckpt, LAYOUT, max_files_per_trigger=1)
    out = parquet.read_parquet(spark, bronze)
    assert out.columns == ["k", "v", "etl_processed_at"]
    assert sorted(tuple(r) for r in out.select("k", "v").collect()) == [
        (1, "x"), (2, "y"), (3, "z"), (4, "w"), (4, "w")
    ]
    stamps = {r["k"]: r["t"] for r in out.groupBy("k").agg(F.min("etl_processed_at").alias("t")).collect()}
    assert stamps[1] <= stamps[3] <= stamps[4]


def test_stream_refuses_a_file_in_another_layout(spark, tmp):
    land(tmp, "a.csv", ["1,x"], 1_000_000)
    write(f"{tmp}/landing/b.csv", "v,k\nx,2\n")
    import pytest

    with pytest.raises(ValueError, match="b.csv"):
        ingest.run_raw_to_bronze_once(spark, f"{tmp}/landing", f"{tmp}/bronze", f"{tmp}/ckpt", LAYOUT)


def test_late_export_with_old_time_is_still_loaded(spark, tmp):
    bronze, ckpt = f"{tmp}/bronze", f"{tmp}/ckpt"
    land(tmp, "march.csv", ["1,a"], 1_800_000_000)
    ingest.run_raw_to_bronze_once(spark, f"{tmp}/landing", bronze, ckpt, LAYOUT)
    # An export for an earlier month arrives weeks late with its old file time.
    land(tmp, "january.csv", ["2,b"], 1_795_000_000)
    ingest.run_raw_to_bronze_once(spark, f"{tmp}/landing", bronze, ckpt, LAYOUT)
    ingest.run_raw_to_bronze_once(spark, f"{tmp}/landing", bronze, ckpt, LAYOUT)
    out = {r["k"]: r["etl_processed_at"] for r in parquet.read_parquet(spark, bronze).collect()}
    assert sorted(out) == [1, 2]
    assert out[2] >= out[1]

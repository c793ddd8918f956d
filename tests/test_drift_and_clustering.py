import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakelayers.operators import clustering, drift
from lakelayers.sources import parquet


def test_drift_against_exact_distributions(spark):
    rng = np.random.default_rng(2)
    loads = [rng.normal(0, 1, 3000), np.round(rng.normal(0.5, 1, 700)), np.full(40, 0.25), np.array([]), rng.exponential(1, 2500), np.array([3.0])]
    stamps = [dt.datetime(2025, 1, d + 1) for d in range(len(loads))]
    rows = [(s, float(v)) for s, values in zip(stamps, loads, strict=True) for v in values] + [(stamps[3], None), (stamps[0], math.nan), (stamps[3], math.nan)]
    df = spark.createDataFrame(rows, "etl_processed_at timestamp, v double").repartition(7)
    found = {(r.etl_processed_at, r.measure): r for r in drift.load_drift(df, {"v": F.col("v"), "none": F.lit(None)}).collect()}
    assert len(found) == 2 * (len(loads) - 1)
    for k in range(1, len(loads)):
        own, old, r = np.sort(loads[k]), np.sort(np.concatenate(loads[:k])), found[stamps[k], "v"]
        assert r.value_count == len(own) and found[stamps[k], "none"].drift is None
        if not len(own):
            assert r.median is None and r.drift is None
            continue
        x = np.concatenate([own, old])
        exact = np.abs(np.searchsorted(own, x, "right") / len(own) - np.searchsorted(old, x, "right") / len(old)).max()
        assert abs(r.drift - exact) < 0.005
        assert own[max(0, len(own) // 2 - 2)] <= r.median <= own[min(len(own) - 1, len(own) // 2 + 2)] and r.median in own


@pytest.mark.parametrize("files", [1, 7, 16])
def test_clustered_files_are_even_and_narrow(spark, tmp, files):
    # A third of the rows share one zone, a tenth have none, and some rows are equal.
    df = spark.range(20000).select(
        F.timestamp_seconds(F.pmod(F.hash("id"), F.lit(86400 * 100))).alias("at"),
        F.when(F.col("id") % 3 == 0, 5).when(F.col("id") % 10 == 1, None).otherwise(F.pmod(F.hash("id", F.lit(1)), F.lit(50))).alias("zone"),
        (F.col("id") % 11).alias("slab"),
    )
    df = df.union(df.limit(100))
    clustering.write_clustered(df, f"{tmp}/out", "at", "zone", files)
    stored = parquet.read_parquet(spark, f"{tmp}/out")
    assert stored.exceptAll(df).count() == 0 and stored.count() == df.count()
    ranges = stored.groupBy(F.col("_metadata.file_name")).agg(F.count("*"), F.min("at"), F.max("at"), F.min("zone"), F.max("zone")).collect()
    assert len(ranges) <= files and max(r[1] for r in ranges) <= 2 * df.count() / len(ranges)
    if files == 16:
        read = [sum(r[4] is not None and r[4] <= z <= r[5] for r in ranges) for z in range(50)]
        assert sum(read) / len(read) <= files / 3


def test_empty_table(spark, tmp):
    df = spark.createDataFrame([], "at timestamp, zone int")
    clustering.write_clustered(df, f"{tmp}/out", "at", "zone", 4)
    assert parquet.read_parquet(spark, f"{tmp}/out").count() == 0
    assert drift.load_drift(df.withColumnRenamed("at", "etl_processed_at"), {"zone": F.col("zone")}).count() == 0

import os

import pytest

from filetools import write
from lakelayers.sources import lake, parquet


def test_overwrite_replaces_rows_and_schema(spark, tmp):
    target = f"{tmp}/t"
    parquet.write_parquet(spark.createDataFrame([(1, "a")], "k int, v string"), target)
    parquet.write_parquet(spark.createDataFrame([(2.5,)], "z double"), target)
    back = parquet.read_parquet(spark, target)
    assert back.columns == ["z"] and [tuple(r) for r in back.collect()] == [(2.5,)]


def test_overwrite_refuses_own_source(spark, tmp):
    target = f"{tmp}/t"
    parquet.write_parquet(spark.createDataFrame([(1,), (2,)], "k int"), target)
    src = parquet.read_parquet(spark, target)
    with pytest.raises(ValueError, match="refusing"):
        parquet.write_parquet(src.where("k > 1"), target)
    assert parquet.read_parquet(spark, target).count() == 2


def test_glob_scan_ignores_markers(spark, tmp):
    target = f"{tmp}/s"
    spark.range(10).repartition(3).write.parquet(target)
    assert any(n.startswith("_SUCCESS") for n in os.listdir(target))
    assert parquet.read_parquet_glob(spark, target + "/*.parquet").count() == 10


def test_lake_paths_and_round_trip(spark, tmp):
    lk = lake.Lake.under(f"{tmp}/lake")
    assert lk.path("bronze", "taxi_data") == f"{tmp}/lake/bronze/taxi_data.parquet"
    df = spark.createDataFrame([(1, "Fare per mile")], "`Fare per mile` int, v string")
    lk.write(df, "bronze", "taxi_data")
    back = lk.read(spark, "bronze", "taxi_data")
    assert back.schema == df.schema and back.collect() == df.collect()
    with pytest.raises(KeyError):
        lk.path("gold", "x")


def test_s3a_settings_take_keys_from_environment():
    # Made-up keys, for the test only.
    env = {lake.ACCESS_KEY_ENV: "made-up-access", lake.SECRET_KEY_ENV: "made-up-secret"}
    settings = lake.s3a_settings("http://store:9000", ssl=False, environ=env)
    assert settings["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert settings["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert settings["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert str(settings["spark.hadoop.fs.s3a.secret.key"]) == "made-up-secret"
    assert "made-up-secret" not in repr(settings)
    with pytest.raises(KeyError):
        lake.s3a_settings("http://store:9000", environ={})


def test_apply_settings_sets_hadoop_options(spark):
    lake.apply_settings(spark, {"spark.hadoop.fs.s3a.connection.timeout": "5000"})
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert conf.get("fs.s3a.connection.timeout") == "5000"


def test_s3a_fail_fast_settings():
    # Made-up keys, for the test only.
    env = {lake.ACCESS_KEY_ENV: "made-up-access", lake.SECRET_KEY_ENV: "made-up-secret"}
    settings = lake.s3a_settings("http://store:9000", fail_fast=True, environ=env)
    assert settings["spark.hadoop.fs.s3a.attempts.maximum"] == "1"
    assert settings["spark.hadoop.fs.s3a.retry.limit"] == "0"
    assert settings["spark.hadoop.fs.s3a.connection.timeout"] == "5000"
    assert settings["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "true"
    assert "made-up-access" not in repr(settings)

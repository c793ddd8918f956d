from filetools import write
from lakelayers.plans import cli
from lakelayers.sources import parquet


def test_cli_jobs(spark, tmp, capsys):
    write(f"{tmp}/raw/a.csv", "trip_distance,fare_amount,RateCodeID\n2.0,10.0,1\n0,5.0,1\n")
    assert cli.run(spark, ["full-refresh", "--source", f"{tmp}/raw", "--bronze", f"{tmp}/b",
                           "--silver", f"{tmp}/s", "--bronze-at", "2024-01-01T00:00:00Z"]) == 0
    assert "counts match" in capsys.readouterr().out
    assert parquet.read_parquet(spark, f"{tmp}/s").columns == [
        "trip_distance", "fare_amount", "etl_processed_at", "fare_per_mile"]
    assert cli.run(spark, ["count-rows", "--table", f"{tmp}/s"]) == 0
    assert capsys.readouterr().out.strip() == "2"
    assert cli.run(spark, ["verify-write", "--target", f"{tmp}/v"]) == 0
    assert "wrote 2 rows, read back 2" in capsys.readouterr().out
    assert cli.run(spark, ["raw-to-bronze", "--source", f"{tmp}/raw", "--bronze", f"{tmp}/b2"]) == 0
    out = capsys.readouterr().out
    assert "loaded 2 rows from a.csv" in out and "trip_distance double" in out


def test_cli_object_store_settings(spark, tmp, capsys, monkeypatch):
    # Made-up keys for this test.
    monkeypatch.setenv("LAKE_S3_ACCESS_KEY", "made-up-access")
    monkeypatch.setenv("LAKE_S3_SECRET_KEY", "made-up-secret")
    spark.range(3).write.parquet(f"{tmp}/t")
    assert cli.run(spark, ["--s3-endpoint", "http://store:9000", "count-rows", "--table", f"{tmp}/t"]) == 0
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert conf.get("fs.s3a.endpoint") == "http://store:9000" and conf.get("fs.s3a.connection.ssl.enabled") == "false"
    assert conf.get("fs.s3a.secret.key") == "made-up-secret"
    shown = capsys.readouterr()
    assert shown.out.strip() == "3" and "made-up" not in shown.err


def test_count_rows_entry_point(spark, tmp, capsys):
    from lakelayers.plans import count_rows

    spark.range(5).write.parquet(f"{tmp}/t")
    assert count_rows.main([f"{tmp}/t"]) == 0
    assert capsys.readouterr().out.strip() == "5"


def test_cli_declared_layout(spark, tmp, capsys):
    from lakelayers.plans.taxi_layouts import CURRENT_LAYOUT, header_of

    row = "1,2025-01-02 03:04:05,2025-01-02 03:10:00,1,2.5,1,N,10,20,1,12.0,0,0.5,2,0,1,15.5,2.5"
    write(f"{tmp}/raw/y.csv", header_of(CURRENT_LAYOUT) + "\n" + row + "\n")
    assert cli.run(spark, ["raw-to-bronze", "--source", f"{tmp}/raw", "--bronze", f"{tmp}/b",
                           "--layout", "current"]) == 0
    out = parquet.read_parquet(spark, f"{tmp}/b")
    assert out.schema.fields[:18] == CURRENT_LAYOUT.fields
    assert out.count() == 1 and "loaded 1 rows from y.csv" in capsys.readouterr().out


def test_cli_stream_runs_are_exactly_once(spark, tmp, capsys):
    from lakelayers.plans.taxi_layouts import CURRENT_LAYOUT, header_of

    row = "1,2025-01-02 03:04:05,2025-01-02 03:10:00,1,2.5,1,N,10,20,1,12.0,0,0.5,2,0,1,15.5,2.5"
    write(f"{tmp}/land/a.csv", header_of(CURRENT_LAYOUT) + "\n" + row + "\n" + row + "\n")
    args = ["stream-to-bronze", "--source", f"{tmp}/land", "--bronze", f"{tmp}/b", "--checkpoint", f"{tmp}/c"]
    assert cli.run(spark, args) == 0
    assert cli.run(spark, args) == 0
    assert capsys.readouterr().out.strip().splitlines()[-1] == "bronze now holds 2 rows"

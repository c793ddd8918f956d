"""The ready-made lake jobs against the SQL that states their results, run by DuckDB."""

import os

import duckdb
import pytest

from lakelayers.plans import fleet
from lakelayers.plans import taxi_lake as tl
from rowsets import same_rows

CASES = [
    (tl.bronze_row_count, tl.BRONZE_ROWS_SQL, False),
    (tl.stored_bronze_row_count, tl.BRONZE_ROWS_SQL, False),
    (tl.bronze_scan, tl.BRONZE_SCAN_SQL, False),
    (tl.bronze_without_silver_drops, tl.BRONZE_WITHOUT_SILVER_DROPS_SQL, False),
    (tl.bronze_restamped, tl.BRONZE_RESTAMPED_SQL, False),
    (tl.bronze_silver_counts, tl.BRONZE_SILVER_COUNTS_SQL, False),
    (tl.bronze_verified_write, tl.BRONZE_VERIFIED_WRITE_SQL, False),
    (tl.silver_preview, tl.SILVER_PREVIEW_SQL, True),
    (tl.bronze_with_fare_per_mile, tl.BRONZE_WITH_FARE_PER_MILE_SQL, False),
    (tl.bronze_stamp_counts, tl.BRONZE_STAMP_COUNTS_SQL, True),
    (tl.bronze_latest_loads, tl.BRONZE_LATEST_LOADS_SQL, False),
    (tl.bronze_silver_differences, tl.BRONZE_SILVER_DIFFERENCES_SQL, False),
    (tl.gold_from_silver, tl.GOLD_SQL, False),
    (tl.bronze_trips_on_road, fleet.TRIPS_ON_ROAD_SQL, False),
    (tl.bronze_fare_quotes, fleet.FARE_QUOTES_SQL, False),
    (tl.silver_schema, tl.SILVER_SCHEMA_SQL, True),
    (tl.silver_over_bronze, tl.SILVER_SCAN_SQL, False),
    (tl.bronze_through_lake, tl.BRONZE_SCAN_SQL, False),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def lake(request, data_dir):
    path = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("bronze_trips", "silver_trips"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, lake, job, sql, ordered):
    path, con = lake
    df = job(spark, path)
    res = con.execute(sql)
    assert df.columns == [d[0] for d in res.description]
    assert same_rows(df.collect(), res.fetchall(), ordered=ordered)


def test_count_check_fails_with_both_counts(spark, lake):
    path, con = lake
    b, s = con.execute("SELECT (SELECT count(*) FROM bronze_trips), (SELECT count(*) FROM silver_trips)").fetchone()
    with pytest.raises(ValueError, match=f"{b}.*{s}"):
        tl.bronze_silver_count_check(spark, path)

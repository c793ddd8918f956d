"""Ready-made jobs over a taxi lake folder.

A taxi lake folder holds the stored layer tables ``bronze_trips.parquet``
and ``silver_trips.parquet``. Each function here takes the session and that
folder and returns a DataFrame, so a scheduler or a notebook can run one
check or report by name. Jobs that write put their output in a fresh folder
below the session's shared checkpoint folder (``spark.checkpoint.dir``).

Stamps default to fixed times so that reruns give identical tables; pass
``at=None`` for the current time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.operators import checks, clustering, drift, explore, keys, records, transforms
from lakelayers.plans import fares, fleet, gold, jobs
from lakelayers.plans.count_rows import stored_row_count
from lakelayers.sources import fs, parquet
from lakelayers.sources.lake import Lake

BRONZE_TABLE = "bronze_trips"
SILVER_TABLE = "silver_trips"

# Fixed processing times for repeatable runs: one for loads into bronze and
# one for refreshes of silver.
BRONZE_AT = _dt.datetime(2024, 1, 1, tzinfo=_dt.timezone.utc)
SILVER_AT = _dt.datetime(2024, 1, 2, tzinfo=_dt.timezone.utc)


# Expected-result SQL (DuckDB, tables as views under their names) stating what the
# jobs below return.
BRONZE_ROWS_SQL = "SELECT count(*)::BIGINT AS row_count FROM bronze_trips"
BRONZE_SCAN_SQL = "SELECT * FROM bronze_trips"
SILVER_SCAN_SQL = "SELECT * FROM silver_trips"
BRONZE_WITHOUT_SILVER_DROPS_SQL = "SELECT * EXCLUDE (RateCodeID, store_and_fwd_flag) FROM bronze_trips"
BRONZE_RESTAMPED_SQL = (
    "SELECT * REPLACE (TIMESTAMP '2024-01-02 00:00:00' AS etl_processed_at) FROM bronze_trips"
)
BRONZE_SILVER_COUNTS_SQL = (
    "SELECT left_rows, right_rows, left_rows = right_rows AS counts_match FROM ("
    "SELECT (SELECT count(*) FROM bronze_trips)::BIGINT AS left_rows, "
    "(SELECT count(*) FROM silver_trips)::BIGINT AS right_rows)"
)
BRONZE_VERIFIED_WRITE_SQL = (
    "SELECT count(*)::BIGINT AS rows_written, count(*)::BIGINT AS rows_read, "
    "true AS counts_match FROM bronze_trips"
)
SILVER_PREVIEW_SQL = "SELECT * FROM silver_trips ORDER BY ALL NULLS FIRST LIMIT 10"
SILVER_SCHEMA_SQL = (
    "SELECT ordinal_position::INTEGER AS ordinal, column_name, "
    "CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' "
    "WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' "
    "WHEN 'TIMESTAMP' THEN 'timestamp' ELSE lower(data_type) END AS data_type, true AS is_nullable "
    "FROM information_schema.columns WHERE table_name = 'silver_trips' ORDER BY ordinal_position"
)
BRONZE_STAMP_COUNTS_SQL = (
    "SELECT etl_processed_at, count(*)::BIGINT AS row_count FROM bronze_trips "
    "GROUP BY etl_processed_at ORDER BY etl_processed_at NULLS FIRST"
)
BRONZE_LATEST_LOADS_SQL = (
    "SELECT b.* FROM bronze_trips b QUALIFY etl_processed_at = max(etl_processed_at) OVER (PARTITION BY "
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RateCodeID, "
    "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge)"
)
BRONZE_SILVER_DIFFERENCES_SQL = (
    "SELECT * EXCLUDE (side), count(*) FILTER (side = 'bronze')::BIGINT AS bronze_rows, "
    "count(*) FILTER (side = 'silver')::BIGINT AS silver_rows FROM ("
    "SELECT * EXCLUDE (RateCodeID, store_and_fwd_flag, etl_processed_at), 'bronze' AS side FROM bronze_trips "
    "UNION ALL SELECT * EXCLUDE (etl_processed_at, fare_per_mile), 'silver' AS side FROM silver_trips) "
    "GROUP BY ALL HAVING bronze_rows <> silver_rows"
)
GOLD_SQL = (
    "SELECT tpep_pickup_datetime::DATE AS pickup_date, PULocationID, count(*)::BIGINT AS trips, "
    "coalesce(sum(CASE WHEN isfinite(total_amount) THEN total_amount::DECIMAL(38, 2) END), 0)::DECIMAL(38, 2) AS revenue, "
    "median(fare_per_mile) FILTER (NOT isnan(fare_per_mile)) AS median_fare_per_mile "
    "FROM silver_trips GROUP BY ALL"
)
BRONZE_WITH_FARE_PER_MILE_SQL = (
    "SELECT *, CASE WHEN trip_distance = 0 THEN NULL ELSE fare_amount / trip_distance END "
    "AS fare_per_mile FROM bronze_trips"
)


def bronze_location(lake_dir: str) -> str:
    return f"{lake_dir.rstrip('/')}/{BRONZE_TABLE}.parquet"


def silver_location(lake_dir: str) -> str:
    return f"{lake_dir.rstrip('/')}/{SILVER_TABLE}.parquet"


def bronze(spark: SparkSession, lake_dir: str) -> DataFrame:
    return parquet.read_parquet(spark, bronze_location(lake_dir))


def silver(spark: SparkSession, lake_dir: str) -> DataFrame:
    return parquet.read_parquet(spark, silver_location(lake_dir))


def bronze_scan(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every stored bronze row, names and types as stored."""
    return bronze(spark, lake_dir)


def bronze_row_count(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Exact bronze row count."""
    return checks.row_count(bronze(spark, lake_dir))


def stored_bronze_row_count(spark: SparkSession, lake_dir: str) -> DataFrame:
    """What the ``count_rows`` entry point prints for the stored bronze table."""
    return stored_row_count(spark, bronze_location(lake_dir))


def bronze_without_silver_drops(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bronze without the columns silver drops (matched without regard to case)."""
    return transforms.drop_columns(bronze(spark, lake_dir), *jobs.TAXI_DROPPED)


def bronze_restamped(spark: SparkSession, lake_dir: str, at: _dt.datetime | None = SILVER_AT) -> DataFrame:
    """Bronze with every processing stamp replaced by one time, in place."""
    return transforms.stamp(bronze(spark, lake_dir), at)


def bronze_silver_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bronze and silver row counts side by side; reports, never fails."""
    return checks.reconcile_counts(bronze(spark, lake_dir), silver(spark, lake_dir))


def bronze_silver_count_check(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bronze and silver row counts; fails with both counts when they differ."""
    return checks.compare_stored_counts(spark, bronze_location(lake_dir), silver_location(lake_dir))


def silver_schema(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The stored silver schema as a table."""
    return explore.schema_report_df(spark, silver(spark, lake_dir))


def silver_preview(spark: SparkSession, lake_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` silver rows sorted by all columns: a repeatable preview."""
    return explore.preview(silver(spark, lake_dir), n)


def bronze_with_fare_per_mile(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bronze with fare per mile appended (NULL for a NULL operand or zero distance)."""
    name, numerator, denominator = jobs.TAXI_RATIO
    return transforms.with_ratio(bronze(spark, lake_dir), name, numerator, denominator)


def bronze_stamp_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bronze rows per processing stamp, oldest first: reloads show as extra stamps."""
    return checks.stamp_counts(bronze(spark, lake_dir))


def bronze_latest_loads(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bronze without what reruns of a load wrote again, stored at a fresh location."""
    target = fs.new_scratch_folder(spark, "latest-loads")
    parquet.write_parquet(records.latest_loads(bronze(spark, lake_dir)), target)
    return parquet.read_parquet(spark, target)


def bronze_silver_differences(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Trips that bronze and silver do not hold equally often, by the columns silver takes over."""
    trips = bronze(spark, lake_dir)
    shared = transforms.drop_columns(trips, *jobs.TAXI_DROPPED, "etl_processed_at").columns
    return records.count_differences(trips, silver(spark, lake_dir), shared, "bronze_rows", "silver_rows")


def gold_from_silver(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The gold layer built from silver, stored at a fresh location."""
    return gold.silver_to_gold(spark, silver_location(lake_dir), fs.new_scratch_folder(spark, "gold"))


def bronze_verified_write(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write bronze to a fresh location and prove it landed by reading it back."""
    target = fs.new_scratch_folder(spark, "verified-write")
    return checks.verified_write(bronze(spark, lake_dir), target)


def silver_over_bronze(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write bronze to a location, then silver over it; the location ends as silver."""
    target = fs.new_scratch_folder(spark, "overwrite")
    parquet.write_parquet(bronze(spark, lake_dir), target)
    parquet.write_parquet(silver(spark, lake_dir), target)
    return parquet.read_parquet(spark, target)


def bronze_through_lake(spark: SparkSession, lake_dir: str, name: str = "taxi_data") -> DataFrame:
    """Write bronze as layer table ``name`` under a local lake root and read it back."""
    lake = Lake.under(fs.new_scratch_folder(spark, "lake"))
    lake.write(bronze(spark, lake_dir), "bronze", name)
    return lake.read(spark, "bronze", name)


def bronze_trips_on_road(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each vendor's trips under way whenever one of its trips begins."""
    return fleet.trips_on_road(bronze(spark, lake_dir))


def bronze_fare_quotes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each trip with the last fare known on its route at its pickup."""
    return fleet.fare_quotes(bronze(spark, lake_dir))


def bronze_load_drift(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How far each load's distances and fares have moved from earlier loads."""
    trips = bronze_with_fare_per_mile(spark, lake_dir)
    return drift.load_drift(trips, {m: F.col(m) for m in ("trip_distance", "fare_amount", "total_amount", "fare_per_mile")})


def silver_clustered(spark: SparkSession, lake_dir: str, files: int = 64) -> DataFrame:
    """Silver stored anew so that searches by pickup zone or day read few files, with each row's file."""
    target = fs.new_scratch_folder(spark, "clustered")
    clustering.write_clustered(silver(spark, lake_dir), target, "tpep_pickup_datetime", "PULocationID", files)
    return parquet.read_parquet(spark, target).select("*", F.col("_metadata.file_name").alias("data_file"))


def bronze_identity(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The smallest sets of columns that tell all trips apart, load stamps aside."""
    return keys.smallest_keys(bronze(spark, lake_dir).drop("etl_processed_at"))


def bronze_unusual_fares(
    spark: SparkSession, lake_dir: str, since: _dt.datetime = _dt.datetime(2025, 7, 1, tzinfo=_dt.timezone.utc)
) -> DataFrame:
    """The trips loaded since a time whose fares are compared with what earlier loads teach."""
    return fares.unusual_fares(bronze(spark, lake_dir), since)

"""Questions to bronze about the fleet: trips on the road, and fares on a route so far."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.operators import timelines

ROUTE = ["PULocationID", "DOLocationID"]

# Expected-result SQL (DuckDB, bronze_trips as a view).
TRIPS_ON_ROAD_SQL = """
WITH moments AS (SELECT DISTINCT VendorID, tpep_pickup_datetime FROM bronze_trips WHERE tpep_pickup_datetime IS NOT NULL),
     events AS (
         SELECT VendorID, tpep_pickup_datetime AS moment, 1 AS change FROM bronze_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime
         UNION ALL
         SELECT VendorID, tpep_dropoff_datetime, -1 FROM bronze_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime
         UNION ALL
         SELECT VendorID, tpep_pickup_datetime, 0 FROM moments),
     sums AS (SELECT DISTINCT VendorID, moment, sum(change) OVER (PARTITION BY VendorID ORDER BY moment) AS n FROM events)
SELECT m.VendorID, m.tpep_pickup_datetime, s.n::BIGINT AS trips_on_road
FROM moments m JOIN sums s ON m.VendorID IS NOT DISTINCT FROM s.VendorID AND m.tpep_pickup_datetime = s.moment
"""
FARE_QUOTES_SQL = """
WITH quotes AS (
    SELECT PULocationID AS pu, DOLocationID AS dl, tpep_dropoff_datetime AS quoted_at, max(fare_amount) AS quoted_fare
    FROM bronze_trips
    WHERE tpep_dropoff_datetime > tpep_pickup_datetime AND fare_amount > 0 AND NOT isnan(fare_amount)
    GROUP BY ALL)
SELECT VendorID, tpep_pickup_datetime, PULocationID, DOLocationID, fare_amount, quoted_fare, quoted_at
FROM bronze_trips b ASOF LEFT JOIN quotes q
ON b.PULocationID = q.pu AND b.DOLocationID = q.dl AND b.tpep_pickup_datetime >= q.quoted_at
"""


def trips_on_road(trips: DataFrame) -> DataFrame:
    """Each vendor's trips under way whenever one of its trips begins; trips without a vendor are one more."""
    return timelines.on_road(trips, ["VendorID"], "tpep_pickup_datetime", "tpep_dropoff_datetime", "trips_on_road")


def fare_quotes(trips: DataFrame) -> DataFrame:
    """Each trip with the fare of the last trip on its route that had ended when it began.

    Only trips that end after they begin and have a positive fare are quoted;
    of those with the same end, the highest fare counts.
    """
    quotable = trips.where("tpep_dropoff_datetime > tpep_pickup_datetime AND fare_amount > 0 AND NOT isnan(fare_amount)")
    quotes = quotable.select(*ROUTE, F.struct("tpep_dropoff_datetime", "fare_amount").alias("quote"))
    rows = trips.select("VendorID", "tpep_pickup_datetime", *ROUTE, "fare_amount")
    quoted = timelines.latest_before(rows, quotes, ROUTE, "tpep_pickup_datetime", "quote")
    quote = F.col("quote")
    return quoted.select(*rows.columns, quote["fare_amount"].alias("quoted_fare"), quote["tpep_dropoff_datetime"].alias("quoted_at"))

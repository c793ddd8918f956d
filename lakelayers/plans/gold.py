"""The gold layer: trips, revenue and typical fare per mile by pickup day and zone.

``silver_to_gold`` replaces the whole table. ``refresh_days`` keeps a table with
a folder for each day and writes only days whose silver rows have changed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayers.operators.transforms import stamp
from lakelayers.sources import fs, parquet

GROUP = ["pickup_date", "PULocationID"]
STORED_DAYS = (
    "PULocationID int, trips bigint, revenue decimal(38,2), median_fare_per_mile double, "
    "refreshed_at timestamp, day_digest string, pickup_date date"
)


def pickup_date() -> Column:
    """The UTC date of the pickup, whatever the session's time zone."""
    return F.expr("date_from_unix_date(int(floor(unix_seconds(tpep_pickup_datetime) / 86400)))").alias("pickup_date")


def daily_zone_totals(silver: DataFrame) -> DataFrame:
    """One row per UTC pickup date and pickup zone; NULL forms groups like any value.

    ``revenue`` sums the total amounts, each rounded to the cent; NULL, NaN and
    infinite ones add nothing. ``median_fare_per_mile`` is the exact median of
    the values that are neither NULL nor NaN, and NULL if there are none.

    Trips are first counted by group and fare per mile, before any group meets
    in one task. Running counts along the fares then find the middle ones;
    Spark keeps these windows on disk when they outgrow memory.
    """
    fare = F.when(~F.isnan("fare_per_mile"), F.col("fare_per_mile"))
    amount = F.expr("try_cast(total_amount AS decimal(38, 2))")
    by_fare = (
        silver.groupBy(pickup_date(), "PULocationID", fare.alias("fare"))
        .agg(F.count("*").alias("trips"), F.sum(amount).alias("revenue"))
        .withColumn("fares", F.when(F.col("fare").isNull(), 0).otherwise(F.col("trips")))
    )
    group = Window.partitionBy(*GROUP)
    ranked = by_fare.select(
        "*", F.sum("fares").over(group).alias("all_fares"), F.sum("fares").over(group.orderBy("fare")).alias("last_rank")
    )

    def fare_at(rank: str):
        return F.max(F.expr(f"CASE WHEN {rank} > last_rank - fares AND {rank} <= last_rank THEN fare END"))

    return ranked.groupBy(*GROUP).agg(
        F.sum("trips").alias("trips"),
        F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(38, 2)")).alias("revenue"),
        ((fare_at("(all_fares + 1) div 2") + fare_at("(all_fares div 2 + 1)")) / 2).alias("median_fare_per_mile"),
    )


def silver_to_gold(spark: SparkSession, silver: str, gold: str) -> DataFrame:
    """Replace the table at ``gold`` by the totals of the silver table; returns it as stored."""
    parquet.write_parquet(daily_zone_totals(parquet.read_parquet(spark, silver)), gold)
    return parquet.read_parquet(spark, gold)


def day_digests(silver: DataFrame, stamp_column: str = "etl_processed_at") -> DataFrame:
    """A digest of each pickup date's silver rows, whatever their order; repeats count, stamps don't."""
    columns = [F.col(c) for c in silver.columns if c != stamp_column]
    row = F.xxhash64(*columns, F.array(*[c.isNull() for c in columns]))  # a hash skips NULL values
    digest = F.concat_ws(" ", F.count("*"), F.sum(row.cast("decimal(38, 0)")), F.bit_xor(row))
    return silver.groupBy(pickup_date()).agg(digest.alias("day_digest"))


def stored_days(spark: SparkSession, gold: str) -> DataFrame:
    """All that :func:`refresh_days` has stored, also days that silver no longer has (without trips)."""
    return spark.read.schema(STORED_DAYS).parquet(gold)


def read_days(spark: SparkSession, gold: str) -> DataFrame:
    """The gold table that :func:`refresh_days` keeps: each day and zone, and when its day was written."""
    columns = [*GROUP, "trips", "revenue", "median_fare_per_mile", "refreshed_at"]
    return stored_days(spark, gold).where("trips > 0").select(columns)


def refresh_days(spark: SparkSession, silver: str, gold: str, at: _dt.datetime | None = None) -> list[_dt.date | None]:
    """Bring the table at ``gold`` up to date with silver; returns the pickup dates written, sorted.

    The table has a folder for each date, with a digest of the silver rows that
    it was made from. Only dates whose digest differs are computed and
    replaced; the files of all others stay as they are. After a stop part-way,
    the next run writes what is left. Trips without a pickup time form a date
    of their own, None. Dates that silver has lost keep one row without trips,
    which :func:`read_days` leaves out.
    """
    if fs.exists(spark, gold) and any(f.name.endswith(".parquet") for f in fs.list_files(spark, gold)):
        raise ValueError(f"{gold} has no folders for days; refresh into a table of its own")
    rows = parquet.read_parquet(spark, silver)
    known = {}
    if fs.exists(spark, gold):
        known = {r.pickup_date: r.day_digest for r in stored_days(spark, gold).select("pickup_date", "day_digest").distinct().collect()}
    now = {r.pickup_date: r.day_digest for r in day_digests(rows).collect()}
    changed = {d: digest for d, digest in now.items() if known.get(d) != digest}
    lost = {d: "" for d in known.keys() - now.keys() if known[d]}
    if not changed and not lost:
        return []
    days = spark.createDataFrame(list(changed.items()) + list(lost.items()), "day date, day_digest string")
    of_day = lambda date: date.eqNullSafe(days["day"])
    totals = daily_zone_totals(rows.join(F.broadcast(days), of_day(pickup_date()), "left_semi"))
    out = days.join(totals, of_day(F.col("pickup_date")), "left").withColumns({"pickup_date": F.col("day"), "trips": F.coalesce("trips", F.lit(0))})
    stored = stamp(out.drop("day"), at, "refreshed_at").repartition("pickup_date")
    stored.write.partitionBy("pickup_date").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(gold)
    return sorted(changed.keys() | lost.keys(), key=lambda d: (d is not None, d or _dt.date.min))

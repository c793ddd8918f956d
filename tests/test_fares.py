import datetime as dt
import math
import os

import numpy as np
import pytest

from lakelayers.plans import fares, taxi_lake

COLUMNS = ("VendorID int, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, trip_distance double, "
           "RateCodeID int, fare_amount double, etl_processed_at timestamp")
OLD, NEW = dt.datetime(2025, 6, 1), dt.datetime(2025, 7, 1)


def trip(miles, minutes, code, fare, stamp=OLD):
    start = dt.datetime(2025, 5, 1)
    return (1, start, None if minutes is None else start + dt.timedelta(minutes=minutes), miles, code, fare, stamp)


def test_metered_flat_and_faulty_trips(spark):
    rng = np.random.default_rng(1)
    rows = [trip(m, t, 1, 3 + 2 * m + 0.5 * t) for m, t in zip(rng.uniform(0.5, 20, 300).tolist(), rng.uniform(2, 60, 300).tolist(), strict=True)]
    rows += [trip(m, 20.0, 2, 70.0) for m in rng.uniform(5, 20, 40).tolist()] + [trip(4.0, 9.0, 1, 900.0), trip(math.nan, 9.0, 1, 20.0), trip(4.0, 9.0, 1, -15.5)]
    asked = [(10.0, 20.0, 1, 33.0), (10.0, 20.0, 1, 60.0), (9.0, 5.0, 2, 70.0), (None, 5.0, None, 1.0), (1e9, None, 1, 500.0), (1.0, 1.0, 1, None), (1.0, 1.0, 1, math.nan)]
    found = fares.unusual_fares(spark.createDataFrame(rows + [trip(*a, NEW) for a in asked], COLUMNS), NEW).collect()
    by_fare = {r.fare_amount: r for r in found}
    assert len(found) == 5 and [by_fare[a[3]].unusual for a in asked[:5]] == [False, True, False, True, True]
    assert abs(by_fare[33.0].expected_fare - 33) < 0.01 and by_fare[70.0].expected_fare == 70


def test_nothing_to_learn_from(spark):
    found = fares.unusual_fares(spark.createDataFrame([trip(1.0, 2.0, 1, 5.0, NEW)], COLUMNS), NEW).collect()
    assert len(found) == 1 and math.isfinite(found[0].expected_fare)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_given_trips_are_priced_well(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    old = taxi_lake.bronze(spark, folder).where("etl_processed_at < '2025-07-01' AND NOT isnan(fare_amount)").toPandas().fare_amount
    found = taxi_lake.bronze_unusual_fares(spark, folder).toPandas()
    assert np.isfinite(found.expected_fare).all()
    assert found.off_by.abs().median() <= (found.fare_amount - old.median()).abs().median() / 4

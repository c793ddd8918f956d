"""Learn what trips usually cost, and find those whose fare is out of line."""

from __future__ import annotations

import dataclasses
import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000
#: Trips beyond these are faulty records, such as a meter left on; they are neither learned from nor metered.
MOST_MILES, MOST_MINUTES = 100.0, 300.0
#: How often the line is fitted again without the trips that are far from it.
ROUNDS = 4


def miles() -> Column:
    """A trip's distance, NULL if it is missing or absurd."""
    return F.when(F.col("trip_distance").between(0.01, MOST_MILES), F.col("trip_distance"))


def minutes() -> Column:
    """How long a trip took, NULL if that is missing or absurd."""
    seconds = F.unix_seconds("tpep_dropoff_datetime") - F.unix_seconds("tpep_pickup_datetime")
    return F.when(seconds.between(1, MOST_MINUTES * 60), seconds / 60)


@dataclasses.dataclass
class UsualFares:
    """A base fare with amounts per mile and minute, flat fares by rate code, and what a trip costs otherwise."""

    base: float
    per_mile: float
    per_minute: float
    flat: dict[int, float]
    otherwise: float

    def expected(self) -> Column:
        """The usual fare of a trip, from columns that hold no dollar amounts; never NULL and above 0."""
        fare = F.coalesce(_line(self.base, self.per_mile, self.per_minute), F.lit(self.otherwise))
        for code, amount in self.flat.items():
            fare = F.when(F.col("RateCodeID") == code, F.lit(amount)).otherwise(fare)
        return F.greatest(fare, F.lit(0.01))


def _line(base: float, per_mile: float, per_minute: float) -> Column:
    return base + per_mile * miles() + per_minute * minutes()


def _median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, ACCURACY)


def learn(trips: DataFrame) -> UsualFares:
    """Fit the fares of ``trips``; refunds and trips without a fare teach nothing.

    A line through miles and minutes is fitted by least squares, then again
    without the trips more than three times as far from it as the median one,
    so that flat and faulty fares do not bend it. Each fit is one aggregation of
    ten sums. A rate code has a flat fare if its fares lie closer to their own
    median than to the line.
    """
    import numpy as np

    known = trips.where((F.col("fare_amount") > 0) & ~F.isnan("fare_amount") & (F.col("fare_amount") < float("inf")))
    otherwise = known.agg(_median(F.col("fare_amount"))).first()[0] or 1.0
    terms = {"one": F.lit(1.0), "miles": miles(), "minutes": minutes(), "fare": F.col("fare_amount")}
    metered = known.where(miles().isNotNull() & minutes().isNotNull())
    fit, near = (otherwise, 0.0, 0.0), F.lit(True)
    for _ in range(ROUNDS):
        sums = {(a, b): F.sum(terms[a] * terms[b]).alias(f"{a} {b}") for a in ("one", "miles", "minutes") for b in terms}
        found = metered.where(near).agg(*sums.values()).first()
        matrix = np.array([float(x or 0) for x in found]).reshape(3, 4)
        fit = tuple(np.linalg.lstsq(matrix[:, :3], matrix[:, 3], rcond=None)[0].tolist()) if matrix[0, 0] else fit
        off = F.abs(F.col("fare_amount") - _line(*fit))
        near = off <= 3 * (metered.agg(_median(off)).first()[0] or 0.0) + 0.01
    by_code = metered.where("RateCodeID IS NOT NULL").groupBy("RateCodeID")
    medians = by_code.agg(_median(F.col("fare_amount")).alias("flat"), _median(F.abs(F.col("fare_amount") - _line(*fit))).alias("off line"))
    offs = metered.join(F.broadcast(medians), "RateCodeID").groupBy("RateCodeID", "flat", "off line").agg(
        _median(F.abs(F.col("fare_amount") - F.col("flat"))).alias("off flat")
    )
    return UsualFares(*fit, {r.RateCodeID: r.flat for r in offs.where("`off flat` < `off line`").collect()}, otherwise)


def unusual_fares(trips: DataFrame, since: _dt.datetime, stamp: str = "etl_processed_at") -> DataFrame:
    """The trips loaded ``since`` a time with their expected fare, learned from those loaded before.

    ``unusual`` marks a fare that is off by more than half of what was
    expected. Trips whose fare is NULL or NaN are left out.
    """
    model = learn(trips.where(F.col(stamp) < F.lit(since)))
    new = trips.where((F.col(stamp) >= F.lit(since)) & F.col("fare_amount").isNotNull() & ~F.isnan("fare_amount"))
    columns = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "fare_amount"]
    priced = new.select(*columns, model.expected().alias("expected_fare"))
    priced = priced.withColumn("off_by", F.col("fare_amount") - F.col("expected_fare"))
    return priced.withColumn("unusual", F.abs("off_by") > F.col("expected_fare") / 2)

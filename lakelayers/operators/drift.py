"""How far the values of each load have moved from those of earlier loads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Quantiles kept of each load. A share of values read off them is right to half of one part of so many.
POINTS = 500
#: Spark's quantile summaries are off by at most one place in so many.
ACCURACY = 20_000


def load_drift(df: DataFrame, measures: Mapping[str, Column], stamp: str = "etl_processed_at") -> DataFrame:
    """One row for each load but the first, and for each of the ``measures``.

    A load is all rows with one ``stamp``. NULL and NaN are no values.
    ``value_count`` is exact, ``median`` a value at most 1 in 20,000 places
    from the middle. ``drift`` is the largest difference, over all numbers x,
    between the shares of values up to x in this load and in all earlier ones
    together, right to 0.005; NULL where either has no values.

    Each load shrinks to a fixed number of quantiles in one aggregation that
    merges summaries, however many rows it has. Comparing loads then takes one
    task for each measure, whose rows are loads and not trips.
    """
    places = [(i + 0.5) / POINTS for i in range(POINTS)] + [0.5]
    numbers = {m: F.when(~F.isnan(c.cast("double")), c.cast("double")) for m, c in measures.items()}
    summaries = [
        F.struct(F.lit(m).alias("measure"), F.count(c).alias("value_count"), F.percentile_approx(c, places, ACCURACY).alias("points"))
        for m, c in numbers.items()
    ]
    loads = df.groupBy(F.col(stamp).alias("etl_processed_at")).agg(F.array(*summaries).alias("summaries"))
    loads = loads.select("etl_processed_at", F.inline("summaries"))
    columns = "etl_processed_at timestamp, measure string, value_count bigint, median double, drift double"
    return loads.groupBy("measure").applyInPandas(compare_loads, columns)


def compare_loads(loads):
    """``median`` and ``drift`` of each load of one measure but the first, from the loads' quantiles."""
    import numpy as np

    loads = loads.sort_values("etl_processed_at", na_position="first")
    values, weights = np.zeros(0), np.zeros(0)
    medians, drifts = [], []
    for count, points in zip(loads["value_count"], loads["points"], strict=True):
        own = np.asarray(points[:-1], float) if count else np.zeros(0)
        medians.append(float(points[-1]) if count else None)
        drifts.append(largest_gap(own, values, weights) if count and len(values) else None)
        at = np.searchsorted(values, own)
        values, weights = np.insert(values, at, own), np.insert(weights, at, count / POINTS)
    loads = loads.assign(median=medians, drift=drifts).iloc[1:]
    return loads[["etl_processed_at", "measure", "value_count", "median", "drift"]]


def largest_gap(own, values, weights) -> float:
    """The largest difference between two distributions: equally heavy sorted points, and weighted ones."""
    import numpy as np

    totals = np.r_[0.0, np.cumsum(weights)]
    gaps = []
    for side in ("left", "right"):  # just before each point, and at it
        for x in (own, values):
            share = np.searchsorted(own, x, side) / len(own)
            gaps.append(np.abs(share - totals[np.searchsorted(values, x, side)] / totals[-1]).max())
    return float(max(gaps))

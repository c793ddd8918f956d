"""Tell which columns of one table are those of another, by what they hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from lakelayers.operators.drift import ACCURACY, largest_gap

#: Quantiles compared of each column.
POINTS = 200


def match_columns(unknown: DataFrame, known: DataFrame, least: float = 0.5) -> DataFrame:
    """One row for each column of ``unknown``: ``column_name``, ``matches`` and ``similarity``.

    Each column of ``known`` is used at most once, and the similarities add up
    to as much as they can. ``matches`` and ``similarity`` are NULL where no
    column left is alike by more than ``least``, as for columns without values.

    Numbers, times and texts only match their own kind. Columns are alike (up
    to 1) if their values are spread alike, equally often missing, and equally
    often above the mean of the row's columns of that kind, which tells a
    trip's end from its start. Of times, the time of day counts, so exports of
    different months match. Names don't count.

    Each table is read once, in one aggregation whose result has a fixed size
    for each column. Only these summaries reach the driver.
    """
    import numpy as np

    new, old = column_profiles(unknown), column_profiles(known)
    alike = np.array([[similarity(a, b) for b in old] for a in new]).reshape(len(new), len(old))
    # One more column for each new one stands for no match.
    chosen = assign(np.hstack([-alike, np.full((len(new), len(new)), -least)]))
    rows = [
        (name, known.columns[c], float(alike[i, c])) if c < len(old) else (name, None, None)
        for i, (name, c) in enumerate(zip(unknown.columns, chosen, strict=True))
    ]
    return unknown.sparkSession.createDataFrame(rows, "column_name string, matches string, similarity double")


def column_profiles(df: DataFrame) -> list[dict]:
    """Kind, quantiles, share of values and share of those above the row's mean, for each column in order."""
    numbered = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    kinds = [kind_of(f.dataType) for f in df.schema]
    values = [as_number(F.col(f"c{i}"), kind) for i, kind in enumerate(kinds)]
    means = {k: mean_of([v for v, other in zip(values, kinds, strict=True) if other == k]) for k in set(kinds)}
    places = [(i + 0.5) / POINTS for i in range(POINTS)]

    def profile(value: Column, kind: str) -> Column:
        spread = F.pmod(value, F.lit(86400.0)) if kind == "time" else value
        above = F.avg(F.when(value.isNotNull(), (value > means[kind]).cast("double")))
        share = F.count(value) / F.nullif(F.count("*"), F.lit(0))
        return F.struct(F.percentile_approx(spread, places, ACCURACY).alias("points"), share.alias("share"), above.alias("above"))

    if not kinds:
        return []
    row = numbered.agg(F.array(*[profile(v, k) for v, k in zip(values, kinds, strict=True)]).alias("profiles")).first()
    return [{"kind": k, **p.asDict()} for k, p in zip(kinds, row.profiles, strict=True)]


def kind_of(data_type) -> str:
    if isinstance(data_type, NumericType):
        return "number"
    return "time" if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)) else "text"


def as_number(value: Column, kind: str) -> Column:
    """Numbers as they are, times in seconds, texts by a hash; NULL for NULL and NaN."""
    if kind == "text":
        return F.when(value.isNotNull(), F.hash(F.to_json(F.struct(value.alias("v")))).cast("double"))
    number = value.cast("timestamp").cast("double") if kind == "time" else value.cast("double")
    return F.when(~F.isnan(number), number)


def mean_of(values: list[Column]) -> Column:
    """The mean of a row's values that are not NULL."""
    total, count = F.lit(0.0), F.lit(0)
    for value in values:
        total += F.coalesce(value, F.lit(0.0))
        count += value.isNotNull().cast("int")
    return total / F.nullif(count, F.lit(0))


def similarity(a: dict, b: dict) -> float:
    """How alike two columns are, from 0 to 1, by their profiles."""
    import numpy as np

    if a["kind"] != b["kind"] or not a["points"] or not b["points"]:
        return 0.0
    gap = largest_gap(np.array(a["points"]), np.array(b["points"]), np.ones(len(b["points"])))
    return (1 - gap) * (1 - abs(a["share"] - b["share"])) * (1 - abs(a["above"] - b["above"]))


def assign(costs) -> list[int]:
    """A column for each row of a matrix with at least as many columns, none twice, at the least total cost.

    Rows come one by one. Each takes the cheapest free column, or one whose
    owner can move on, where moving all owners on the way costs least.
    """
    import numpy as np

    owner: dict[int, int] = {}
    for row in range(len(costs)):
        reached, before = costs[row].astype(float), {}
        changed = True
        while changed:
            changed = False
            for column, held_by in owner.items():
                moved = reached[column] - costs[held_by, column] + costs[held_by]
                for better in np.flatnonzero(moved < reached - 1e-12).tolist():
                    reached[better], before[better], changed = moved[better], column, True
        column = min((c for c in range(costs.shape[1]) if c not in owner), key=lambda c: reached[c])
        while column in before:
            owner[column] = owner[before[column]]
            column = before[column]
        owner[column] = row
    columns = {row: column for column, row in owner.items()}
    return [columns[row] for row in range(len(costs))]

"""Running sums and maxima along time, for groups of any size.

A group's rows are cut into days. What each day adds is small; running over
the days gives each one what it takes over from those before, so no task ever
holds a whole group.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = "day of the timeline"


def running(rows: DataFrame, group: list[str], time: str, name: str, largest: bool = False) -> DataFrame:
    """``rows`` with column ``name`` summed up over the group's rows until each one's time.

    Rows at the same time count for each other. With ``largest`` it is the
    largest value so far instead of the sum. NULL forms a group like any other
    value and adds nothing where it is a value; ``time`` must not be NULL.
    """
    best = F.max if largest else F.sum
    rows = rows.withColumn(DAY, F.floor(F.unix_seconds(time) / 86400))
    earlier = Window.partitionBy(*group).orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*group, DAY).agg(best(name).alias("own"))
    days = days.withColumn("before", best("own").over(earlier)).where("before IS NOT NULL").drop("own")
    rows = rows.withColumn(name, best(name).over(Window.partitionBy(*group, DAY).orderBy(time)))
    same = reduce(and_, [rows[c].eqNullSafe(days[c]) for c in [*group, DAY]])
    own, before = rows[name], days["before"]
    total = F.greatest(own, before) if largest else F.coalesce(own + before, own, before)
    return rows.join(days, same, "left").select(*[total.alias(c) if c == name else rows[c] for c in rows.columns if c != DAY])


def on_road(trips: DataFrame, group: list[str], start: str, end: str, name: str) -> DataFrame:
    """How many of a group's trips are under way at each moment one begins.

    One row per group and start that occur together. A trip counts from its
    start until just before its end; one without both times, or that ends no
    later than it starts, never counts.
    """
    moves = F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) > F.col(start))
    event = lambda time, change, begins: F.struct(F.col(time).alias(start), change.cast("long").alias(name), F.lit(begins).alias("begins"))
    events = trips.select(*group, F.inline(F.array(event(start, moves.cast("int"), True), event(end, -moves.cast("int"), False))))
    events = events.where(F.col(start).isNotNull() & (F.col("begins") | (F.col(name) != 0)))
    moments = events.groupBy(*group, start).agg(F.sum(name).alias(name), F.max("begins").alias("begins"))
    return running(moments, group, start, name).where("begins").drop("begins")


def latest_before(rows: DataFrame, events: DataFrame, group: list[str], time: str, name: str) -> DataFrame:
    """``rows`` with column ``name``: the latest of their group's ``events`` up to their own time.

    ``events`` has the columns ``group`` and the struct ``name``, which begins
    with the event's time; of events at one time the largest struct counts. It
    is NULL where there is no such event, and for rows without a time or
    without all of the group's values.
    """
    at = "time of row or event"
    whole = lambda columns: reduce(and_, [F.col(c).isNotNull() for c in columns])
    first = events.schema[name].dataType.fieldNames()[0]
    known = events.select(*group, F.col(name)[first].alias(at), name).where(whole([*group, at]))
    known = known.groupBy(*group, at).agg(F.max(name).alias(name))
    asked = rows.where(whole([*group, time])).select(*group, F.col(time).alias(at), F.struct(*rows.columns).alias("row"))
    found = running(asked.unionByName(known, allowMissingColumns=True), group, at, name, largest=True)
    return found.where("row IS NOT NULL").select("row.*", name).unionByName(rows.where(~whole([*group, time])), allowMissingColumns=True)

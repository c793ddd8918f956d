"""Operators on whole records, for tables without a key.

Two rows hold the same record if they agree in all columns that matter; NULL
agrees with NULL, NaN with NaN and 0 with -0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _columns(names: list[str]) -> list:
    return [F.col("`" + n.replace("`", "``") + "`") for n in names]


def latest_loads(df: DataFrame, stamp: str = "etl_processed_at") -> DataFrame:
    """Each record only under its latest ``stamp``, as often as it occurs there.

    Clears a table of what reruns of a load wrote again. Records agree in all
    columns but the stamp. Rows without a stamp stay.

    Only the records with several stamps are joined back to the rows. They are
    few, so Spark can send them to all tasks; if not, it splits a record that
    holds many rows over several tasks.
    """
    record = F.struct(*_columns([c for c in df.columns if c != stamp]))
    loads = df.select(record.alias("record"), F.col(stamp).alias("loaded_at")).groupBy("record")
    reloaded = loads.agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("latest")).where("first < latest")
    return df.join(reloaded, (record == reloaded["record"]) & (F.col(stamp) < reloaded["latest"]), "left_anti")


def count_differences(
    left: DataFrame, right: DataFrame, columns: list[str], left_rows: str = "left_rows", right_rows: str = "right_rows"
) -> DataFrame:
    """Records that do not occur equally often in two tables, with their rows in each.

    A record is a combination of values in ``columns``. Both tables are counted
    in one aggregation, so repeated rows shrink to counts before the shuffle.
    """
    kept = _columns(columns)
    sides = left.select(*kept, F.lit(1).alias(left_rows), F.lit(0).alias(right_rows)).unionByName(
        right.select(*kept, F.lit(0).alias(left_rows), F.lit(1).alias(right_rows))
    )
    counted = sides.groupBy(*kept).agg(F.sum(left_rows).alias(left_rows), F.sum(right_rows).alias(right_rows))
    return counted.where(F.col(left_rows) != F.col(right_rows))

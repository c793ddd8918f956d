"""Find the smallest sets of columns that tell all records of a table apart.

A set of columns identifies the records if any two different ones differ in at
least one of its columns. Trying all sets would take a pass for each of
thousands. Instead, pairs of records that are hard to tell apart are gathered:
only sets that hold a column of each pair's difference can identify the table.
The smallest such sets are tried on all records; a set that fails yields new
pairs, and the search goes on until only sets that pass are left.

Only hashes are shuffled: of a set's values in a record, and of the whole
record. Sets first meet the records in one of ``SLICES`` slices of these hashes,
where equal values stay together. Most wrong sets fail there; only those that
don't go on to larger slices, and then to all records.

Each pass reads the table again, so one that is costly to compute should be
stored first.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelayers.operators.transforms import quoted

#: Sets tried in one pass over the records.
BATCH = 12
#: Pairs read after a pass for each set that failed. They only guide the search.
PAIRS = 200
#: Sets are tried on one of so many slices of the records, in turn. The last try takes all records.
SLICES = (64, 8, 1)


def smallest_keys(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every identifying set of ``columns`` (by default all) that has as few columns as any.

    Rows that agree in all columns are one record: NULL agrees with NULL, NaN
    with NaN and 0 with -0. Returns ``column_names``, joined by commas in the
    table's order, and ``column_count``. An empty table gives no rows; where
    all rows are one record, every single column identifies it.
    """
    columns = columns or df.columns
    records = df.select([quoted(c).alias(f"_{i}") for i, c in enumerate(columns)])
    found = _search(records, len(columns)) if records.head(1) else []
    rows = [(",".join(columns[i] for i in sorted(s)), len(s)) for s in found]
    return df.sparkSession.createDataFrame(rows, "column_names string, column_count int")


def _search(records: DataFrame, width: int) -> list[frozenset[int]]:
    everything = frozenset(range(width))
    # Leaving out one column at a time finds records that differ in it alone.
    differences = _minimal(_failures(records, [everything - {i} for i in everything], SLICES[0])[1]) if width > 1 else set()
    passed: set[frozenset[int]] = set()
    while True:
        candidates = smallest_hitting_sets(differences, width)
        untried = [c for c in candidates if c not in passed]
        if not untried:
            return sorted(candidates, key=sorted)
        batch = untried[:: max(1, len(untried) // BATCH)][:BATCH]
        for slices in SLICES:
            failed, more = _failures(records, batch, slices)
            if failed:
                break
        if slices == 1:
            passed |= set(batch) - failed
        differences = _minimal(differences | more)


def _minimal(sets: set[frozenset[int]]) -> set[frozenset[int]]:
    """The sets that hold no other one."""
    kept: list[frozenset[int]] = []
    for s in sorted(sets, key=len):
        if not any(k <= s for k in kept):
            kept.append(s)
    return set(kept)


def smallest_hitting_sets(differences: set[frozenset[int]], width: int) -> list[frozenset[int]]:
    """All sets with as few columns as possible, but one at least, that share a column with each difference."""
    needed = {next(iter(d)) for d in differences if len(d) == 1}
    open_ones = [d for d in differences if not d & needed]
    free = [i for i in range(width) if i not in needed]
    for size in range(0 if needed else 1, len(free) + 1):
        found = [needed | set(more) for more in combinations(free, size) if all(not d.isdisjoint(more) for d in open_ones)]
        if found:
            return [frozenset(f) for f in found]
    return [frozenset(range(width))]


def _failures(records: DataFrame, sets: list[frozenset[int]], slices: int):
    """The sets that do not identify the records, and in which columns some records that they confuse differ.

    Each set is tried on the records in one of ``slices`` slices.
    """
    names = records.columns
    # A column's number goes into its hashes, so that equal values of two columns don't cancel out.
    hashed = records.select("*", *[F.xxhash64(F.lit(i), n).alias(f"h{n}") for i, n in enumerate(names)])
    mixed = lambda s: reduce(Column.bitwiseXOR, [F.col(f"h{names[i]}") for i in sorted(s)])
    record = mixed(range(len(names))).alias("record")
    tried = hashed.select(record, F.posexplode(F.array(*[mixed(s) for s in sets])).alias("tried", "key")).where(F.col("key") % slices == 0)
    confused = tried.groupBy("tried", "key").agg(F.min("record").alias("a"), F.max("record").alias("b")).where("a < b")
    place = F.row_number().over(Window.partitionBy("tried").orderBy("a"))
    pairs = confused.select("tried", "a", "b").withColumn("place", place).where(F.col("place") <= PAIRS).collect()
    if not pairs:
        return set(), set()
    wanted = records.sparkSession.createDataFrame([(r.tried, r.a, r.b) for r in pairs], "tried int, a long, b long")
    either = F.broadcast(wanted.select(F.explode(F.array("a", "b")).alias("record")).distinct())
    rows = hashed.select(record, F.struct(*names).alias("row")).join(either, "record").groupBy("record").agg(F.first("row").alias("row"))
    one, other = (rows.select(F.col("record").alias(side), F.col("row").alias(f"{side}_row")) for side in ("a", "b"))
    differs = F.array(*[~F.col("a_row")[n].eqNullSafe(F.col("b_row")[n]) for n in names]).alias("differs")
    found = wanted.join(one, "a").join(other, "b").select("tried", differs).distinct().collect()
    # Only records that agree in a set's values, not just in their hash, speak against it.
    real = [(sets[r.tried], frozenset(i for i, d in enumerate(r.differs) if d)) for r in found]
    real = [(s, d) for s, d in real if d and not s & d]
    return {s for s, _ in real}, {d for _, d in real}

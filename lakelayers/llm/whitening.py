"""Whiten embeddings along their leading components, found by spectrum slicing.

Spark sums the vectors, then their centred products; only those sums, whose
size depends on the number of dimensions, reach the driver. There the inertia
of a shifted covariance (the signs in its LDL' factors) counts the eigenvalues
above the shift. Halving intervals by these counts isolates each leading
eigenvalue, Rayleigh quotient iteration finds it with its vector, and two more
counts certify that it has the right number.
"""

from __future__ import annotations

import dataclasses
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType


@dataclasses.dataclass
class Whitening:
    """What whitening needs to know; ``components`` has one unit vector in each row."""

    count: int
    sums: list[float]
    components: list[list[float]]
    eigenvalues: list[float]
    total_variance: float


def positive_pivots(matrix) -> int:
    """How many eigenvalues of a symmetric matrix are above zero, by the signs in its LDL' factors.

    Rows and columns are exchanged so that the pivot, one entry or a block of
    two by two, is never small beside what is left (Bunch and Parlett).
    """
    import numpy as np

    a, above = np.array(matrix, float), 0
    while len(a):
        n = len(a)
        diagonal = np.abs(np.diag(a))
        top = int(diagonal.argmax())
        off = np.abs(a - np.diag(np.diag(a)))
        i, j = divmod(int(off.argmax()), n)
        if max(diagonal[top], off[i, j]) == 0:
            return above
        pivot = [top] if diagonal[top] >= (1 + math.sqrt(17)) / 8 * off[i, j] else [i, j]
        rest = np.setdiff1d(np.arange(n), pivot)
        block, side = a[np.ix_(pivot, pivot)], a[np.ix_(rest, pivot)]
        above += 1 if len(pivot) == 2 else int(block[0, 0] > 0)
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(block, side.T)
        a = (a + a.T) / 2
    return above


def leading_components(covariance, most: int):
    """The largest eigenvalues of a covariance matrix, falling, and their unit vectors as rows.

    Eigenvalues that rounding cannot tell from zero are left out. Where some
    are equal but for rounding, their vectors are any that span the same space.
    """
    import numpy as np

    v, n = np.asarray(covariance, float), len(covariance)
    bound = float(np.abs(v).sum(axis=1).max(initial=0))
    rounding = 8 * n * np.finfo(float).eps * bound
    above = lambda shift: positive_pivots(v - shift * np.eye(n))
    count = min(most, above(rounding)) if bound else 0
    values, vectors = [], np.zeros((0, n))
    random = np.random.default_rng(n)
    while len(values) < count:
        k = len(values)
        low, high = rounding, bound + rounding
        # Above high are the eigenvalues found; above low is at least one more, until it is alone.
        while high - low > rounding:
            middle = (low + high) / 2
            more = above(middle) - k
            low, high = (low, middle) if more <= 0 else (middle, high)
            if more == 1 and high - low < low / 64:
                break
        value, vector = refined(v, (low + high) / 2, vectors, random)
        if not (above(value + 2 * rounding) <= k < above(value - 2 * rounding)):
            value, vector = refined(v, bisected(above, k, low, high, rounding), vectors, random, fixed=True)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def bisected(above, k: int, low: float, high: float, width: float) -> float:
    """The eigenvalue number ``k``, counted from zero, by counts alone."""
    while high - low > width:
        middle = (low + high) / 2
        low, high = (middle, high) if above(middle) > k else (low, middle)
    return (low + high) / 2


def refined(v, shift: float, found, random, fixed: bool = False):
    """The eigenpair near ``shift`` that is orthogonal to the vectors found, by Rayleigh quotient iteration.

    The first steps, or with ``fixed`` all, keep the shift, so that the
    iteration stays with the eigenvalue that the counts have isolated.
    """
    import numpy as np

    n = len(v)
    tiny = np.finfo(float).eps * np.abs(v).max()
    x = random.standard_normal(n)
    for step in range(30):
        x -= found.T @ (found @ x)
        x /= np.linalg.norm(x)
        value = float(x @ v @ x)
        if step > 3 and np.linalg.norm(v @ x - value * x) <= 4 * n * tiny:
            break
        at = shift if fixed or step < 4 else value
        try:
            x = np.linalg.solve(v - at * np.eye(n), x)
        except np.linalg.LinAlgError:
            x = np.linalg.solve(v - (at + n * tiny) * np.eye(n), x)
        x /= np.linalg.norm(x)
    x -= found.T @ (found @ x)
    x /= np.linalg.norm(x)
    return float(x @ v @ x), x


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < math.inf))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def common_length(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is usable and as long as most are, or the longest of equally many."""
    rows = vectors.where(usable(F.col(column)))
    lengths = rows.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(column) == (lengths["length"] if lengths else 0))


def summed(rows: DataFrame, make):
    """The sum of ``make`` over blocks of rows (vectors as a matrix), itself a matrix.

    Each task adds up its own rows. The tasks' results are added by matrix row,
    so what a task or the driver holds depends on the dimensions alone.
    """
    import numpy as np

    schema = "place int, entries array<double>"

    def emitted(totals: dict):
        import pyarrow as pa

        places = pa.array(list(totals), pa.int32())
        return pa.RecordBatch.from_arrays([places, pa.array([v.tolist() for v in totals.values()], pa.list_(pa.float64()))], names=["place", "entries"])

    def blocks(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                values = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                for start in range(0, len(values), 4096):
                    part = make(values[start : start + 4096])
                    total = part if total is None else total + part
        yield emitted(dict(enumerate(total if total is not None else [])))

    def added(batches):
        totals: dict = {}
        for batch in batches:
            for place, entries in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                row = entries.values.to_numpy()
                totals[place] = totals[place] + row if place in totals else row
        yield emitted(totals)

    found = rows.mapInArrow(blocks, schema).repartition("place").mapInArrow(added, schema).collect()
    return np.array([r.entries for r in sorted(found, key=lambda r: r.place)])


def fit(vectors: DataFrame, column: str, most: int = 8) -> Whitening:
    """Learn to whiten from all usable vectors of an array column, up to ``most`` components.

    Entries are centred before they are multiplied, and each covariance has the
    number of vectors as its divisor. Sums of whole numbers are exact up to 2^53.
    """
    import numpy as np

    rows = common_length(vectors, column).select(F.col(column).cast("array<double>").alias("v"))
    found = summed(rows, lambda x: np.r_[x.sum(axis=0), len(x)][None])
    if not found.size or found.shape[1] == 1:
        return Whitening(int(found.sum()), [], [], [], 0.0)
    count, sums = int(found[0, -1]), found[0, :-1]
    near = np.round(sums / count)  # whole numbers lose nothing when these are taken off first
    rest = (sums - count * near) / count

    def products(x):
        x = (x - near) - rest
        return x.T @ x

    covariance = summed(rows, products) / count
    values, components = leading_components((covariance + covariance.T) / 2, most)
    return Whitening(count, sums.tolist(), components.tolist(), values.tolist(), float(np.trace(covariance)))


def whiten(vectors: DataFrame, column: str, model: Whitening, name: str = "whitened") -> DataFrame:
    """All rows with a usable vector, and its whitened coordinates in the new column ``name``.

    Vectors that are null, hold a null, NaN or infinite entry or differ in
    length from most others are left out. A column called ``name`` is replaced.
    """
    import numpy as np

    rows = vectors.where(usable(F.col(column)) & (F.size(column) == len(model.sums)))
    kept = [c for c in vectors.columns if c.lower() != name.lower()]
    schema = StructType([vectors.schema[c] for c in kept] + [StructField(name, ArrayType(DoubleType()))])
    sums, near = np.array(model.sums), np.round(np.array(model.sums) / max(model.count, 1))
    rest = (sums - model.count * near) / max(model.count, 1)
    scaled = np.zeros((len(sums), 0))
    if model.components:
        scaled = np.array(model.components).T / np.sqrt(np.array(model.eigenvalues))

    def run(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        names = to_arrow_schema(schema).names
        for batch in batches:
            values = batch.column(batch.num_columns - 1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            made = ((values - near) - rest) @ scaled
            offsets = pa.array(np.arange(len(made) + 1, dtype=np.int32) * made.shape[1])
            whitened = pa.ListArray.from_arrays(offsets, pa.array(made.ravel()))
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + [whitened], names=names)

    return rows.select(*kept, F.col(column).cast("array<double>").alias("vector to whiten")).mapInArrow(run, schema)


def identity_error(whitened: DataFrame, components: int, name: str = "whitened") -> float:
    """The largest entry, without its sign, of the coordinates' covariance minus the identity."""
    coordinate = lambda i: F.col(name)[i]
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    sums = [F.covar_pop(coordinate(i), coordinate(j)).alias(f"{i}, {j}") for i, j in pairs]
    found = whitened.agg(*sums).first() if pairs else []
    return max((abs((value or 0.0) - (i == j)) for value, (i, j) in zip(found, pairs, strict=True)), default=0.0)

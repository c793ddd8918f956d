"""Near-duplicate documents by SimHash fingerprints and vantage-point trees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakelayers.llm.components import connected_components
from lakelayers.llm.texts import map_texts, stored

BITS = 64
SHARD_POINTS = 10_000
LEAF_POINTS = 64


def fingerprints(docs: DataFrame, id_column: str, text_column: str, words: int = 3) -> DataFrame:
    """``id_column`` and the 64-bit ``fingerprint`` of each whole text.

    A-Z become lower case and white space parts the words. Each run of
    ``words`` words is hashed (XXH64, seed 42), repeats included; a bit is set
    if over half the hashes have it. A text of fewer words is one run; a null
    text or one without words has fingerprint 0.
    """

    def make():
        import numpy as np

        def analyse(texts):
            return [np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64)]

        return analyse

    return map_texts(docs, [id_column], text_column, make, [StructField("fingerprint", LongType())])


def fingerprint(text: bytes, words: int) -> int:
    """One text's fingerprint, as an unsigned number."""
    from itertools import repeat

    import numpy as np
    from xxhash import xxh64_intdigest

    tokens = text.lower().split()
    if len(tokens) <= words:
        return xxh64_intdigest(b" ".join(tokens), 42) if tokens else 0
    runs = map(b" ".join, zip(*(tokens[i:] for i in range(words)), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(42)), np.uint64, len(tokens) - words + 1)
    # Sums of up to 128 rows fit in a byte, which adds many bits at a time.
    rows = -(-len(hashes) // 128)
    padded = np.zeros(rows * 128, np.uint64)
    padded[: len(hashes)] = hashes
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(128, rows * BITS)
    counts = bits.sum(axis=0, dtype=np.uint8).reshape(rows, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def near_duplicates(
    docs: DataFrame, id_column: str, text_column: str, words: int = 3, max_distance: int = 3
) -> DataFrame:
    """``id_column``, ``fingerprint`` and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest id reachable over
    links, the document's own included. Documents of equal fingerprints are one
    point of the search, however many they are. Rows that repeat an id all stay.
    """
    prints = stored(fingerprints(docs, id_column, text_column, words))
    points = stored(prints.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")))
    classes = connected_components(close_points(points.where("first_id IS NOT NULL"), max_distance))
    component = F.coalesce("component", "first_id").alias("component_id")
    found = points.join(classes, F.col("first_id") == F.col("node"), "left").select("fingerprint", component)
    return prints.join(found, "fingerprint").select(id_column, "fingerprint", "component_id")


def close_points(points: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the points as all close pairs would.

    Two fingerprints that differ in at most d bits agree in one of d + 1
    blocks, so points are sharded by block first. Vantage points split large
    shards further, and a tree in each shard finds its close pairs. A shard
    returns a spanning forest of its pairs, not each of them.
    """
    blocks = max_distance + 1
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    keys = [
        F.xxhash64(F.lit(i), F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << (high - low)) - 1))
        for i, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False))
    ] if blocks > 1 else [F.xxhash64("fingerprint")]
    placed = points.select(F.explode(F.array(*keys)).alias("shard"), "fingerprint", "first_id")
    placed = split_shards(placed, max_distance, SHARD_POINTS)
    kind = points.schema["first_id"].dataType
    schema = StructType([StructField("a", kind), StructField("b", kind)])

    def run(batches):
        import numpy as np
        import pyarrow as pa

        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        shard = table.column("shard").to_numpy()
        order = np.argsort(shard, kind="stable")
        prints = table.column("fingerprint").to_numpy().view(np.uint64)[order]
        root = spanning_forest(shard[order], prints, max_distance)
        moved = np.flatnonzero(root != np.arange(len(root)))
        ids = table.column("first_id").take(pa.array(order))
        if len(moved):
            pair = [ids.take(pa.array(moved)).combine_chunks(), ids.take(pa.array(root[moved])).combine_chunks()]
            yield pa.RecordBatch.from_arrays(pair, names=["a", "b"])

    return placed.repartition("shard").mapInArrow(run, schema)


def split_shards(placed: DataFrame, radius: int, limit: int) -> DataFrame:
    """Split each shard of over ``limit`` points around a vantage point.

    Points up to the median distance go inside, the others outside; those
    outside but within ``radius`` of the border also go inside, so that every
    close pair shares a shard (triangle inequality). A shard that hardly
    shrinks, as all its points lie close together, stays whole.
    """
    done = None
    while True:
        sizes = placed.groupBy("shard").agg(F.count("*").alias("size"), F.min("fingerprint").alias("vantage"))
        large = stored(sizes.where(F.col("size") > limit))
        if large.isEmpty():
            return placed if done is None else done.union(placed)
        away = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("vantage")))
        far = placed.join(F.broadcast(large) if large.count() < 1000 else large, "shard").withColumn("away", away)
        border = far.groupBy("shard").agg(
            F.percentile_approx("away", 0.5).alias("border"), F.first("size").alias("size"), F.first("vantage").alias("vantage")
        )
        inside = F.col("away") <= F.col("border") + radius
        near = far.join(border.select("shard", "border"), "shard")
        shrunk = near.groupBy("shard", "border").agg(F.count_if(inside).alias("inner"), F.first("size").alias("size"))
        cut = stored(shrunk.where("inner < 0.9 * size").select("shard", "border").join(large, "shard"))
        rest = placed.join(cut, "shard", "left_anti")
        done = rest if done is None else done.union(rest)
        split = placed.join(cut, "shard").withColumn("away", away)
        sides = F.array_compact(F.array(F.when(inside, 0), F.when(F.col("away") > F.col("border"), 1)))
        side = split.select("shard", "fingerprint", "first_id", F.explode(sides).alias("side"))
        placed = stored(side.select(F.xxhash64("shard", "side").alias("shard"), "fingerprint", "first_id"))


def spanning_forest(shard, prints, radius: int):
    """For each point the first point that it is connected to within its shard.

    ``shard`` is sorted. Points of small shards are compared with those at each
    offset at once; larger shards are searched as vantage-point trees.
    """
    import numpy as np

    parent = np.arange(len(prints))
    starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
    sizes = np.diff(np.r_[starts, len(shard)])
    small = np.repeat(sizes <= LEAF_POINTS, sizes)
    for offset in range(1, LEAF_POINTS):
        left = np.flatnonzero(small[:-offset] & (shard[offset:] == shard[:-offset]))
        if not len(left):
            break
        left = left[np.bitwise_count(prints[left] ^ prints[left + offset]) <= radius]
        unite(parent, left, left + offset)
    for start, size in zip(starts[sizes > LEAF_POINTS], sizes[sizes > LEAF_POINTS], strict=True):
        for a, b in tree_pairs(prints, np.arange(start, start + size), radius):
            unite(parent, a, b)
    return roots(parent, np.arange(len(parent)))


def tree_pairs(prints, members, radius: int):
    """Pairs of ``members`` at most ``radius`` apart, in blocks; some come twice."""
    import numpy as np

    if len(members) > LEAF_POINTS:
        away = np.bitwise_count(prints[members] ^ prints[members[0]]).astype(int)
        border = int(np.median(away))
        inner, outer = members[away <= border + radius], members[away > border]
        if len(inner) < 0.9 * len(members):
            yield from tree_pairs(prints, inner, radius)
            yield from tree_pairs(prints, outer, radius)
            return
    for start in range(0, len(members), 512):
        rows = members[start : start + 512]
        a, b = np.nonzero(np.bitwise_count(prints[rows, None] ^ prints[None, members[start:]]) <= radius)
        yield rows[a[a < b]], members[start:][b[a < b]]


def roots(parent, nodes):
    """The root of each node's tree."""
    found = parent[nodes]
    while (parent[found] != found).any():
        found = parent[found]
    return found


def unite(parent, a, b) -> None:
    """Join the trees of each a and b, the larger root below the smaller."""
    import numpy as np

    while len(a):
        a, b = roots(parent, a), roots(parent, b)
        a, b = a[a != b], b[a != b]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))

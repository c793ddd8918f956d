"""Remove passages that occur more than once, by a sparse suffix array.

Sorting every suffix of a corpus is out of reach, so only anchors are sorted:
places whose next ``GRAM`` bytes have the smallest hash of a whole passage
length. Equal passages hold equal anchors at equal places. Where the bytes
around an anchor recur in full, all is known; the remaining anchors are sorted
by what follows and by what precedes them, and shared prefixes of neighbours in
both orders tell which passages through an anchor recur.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from lakelayers.llm.texts import TEXT, as_bytes, map_texts, slices, written

GRAM = 32
SHALLOW = 32
TRIE_STRINGS = 16
GROUP_CONTEXTS = 20_000
#: What tells documents apart: the id, and a hash of the text, as ids may repeat.
DOCUMENT = ["row id", "row mark"]
SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])


def sliding(values, width: int, best):
    """``best`` (np.minimum or np.maximum) of each ``width`` values in a row."""
    import numpy as np

    filled = np.full(-(-len(values) // width) * width, values[-1])
    filled[: len(values)] = values
    blocks = filled.reshape(-1, width)
    ahead = best.accumulate(blocks, axis=1).ravel()
    behind = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def anchors_of(text: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """Each anchor's hash and place, and the first and last passage that it stands for.

    A passage is known by its start. Of all places where ``GRAM`` bytes fit in,
    its anchor has the smallest hash, then the first place; so equal passages
    have equal anchors, whatever surrounds them.
    """
    import numpy as np

    if len(text) < length:
        return
    count = len(text) - GRAM + 1
    words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    hashes = np.zeros(count, np.uint64)
    for start in range(0, GRAM, 8):
        hashes = (hashes ^ words[start : start + count]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    width = length - GRAM + 1
    least = sliding(hashes, width, np.minimum)
    turns = np.flatnonzero(least[1:] != least[:-1]) + 1
    firsts, lasts = np.r_[0, turns], np.r_[turns, len(least)] - 1
    # Where hashes recur, as in a repeated word, passages of one smallest hash have several anchors.
    for first, last, smallest in zip(firsts.tolist(), lasts.tolist(), least[firsts], strict=True):
        places = np.flatnonzero(hashes[first : last + width] == smallest) + first
        for place in places.tolist():
            if first <= last:
                yield int(smallest), place, first, min(last, place)
                first = max(first, place + 1)


def find_anchors(texts: DataFrame, length: int) -> DataFrame:
    """The document, ``place`` and ``gram`` (a hash of its first bytes) of every anchor.

    Its passages start up to ``most`` bytes before it, the last one ``least``
    bytes before it; ``around`` is a hash of all their bytes.
    """
    longs = [StructField(n, LongType()) for n in ("place", "gram", "around")]
    ints = [StructField(n, IntegerType()) for n in ("most", "least")]
    schema = StructType([texts.schema[c] for c in DOCUMENT] + longs + ints)

    def run(batches):
        import numpy as np
        import pyarrow as pa
        from xxhash import xxh3_64_intdigest

        for part in slices(batches):
            found = [
                (row, place, gram, xxh3_64_intdigest(text[first : last + length], place - first), place - first, place - last)
                for row, text in enumerate(as_bytes(part.column(2)))
                for gram, place, first, last in anchors_of(text, length)
            ]
            rows, places, grams, around, most, least = zip(*found, strict=True) if found else [[]] * 6
            taken = pa.array(rows, pa.int64())
            hashes = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (grams, around)]
            columns = [part.column(0).take(taken), part.column(1).take(taken), pa.array(places, pa.int64()), *hashes]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(x, pa.int32()) for x in (most, least)], names=schema.names)

    return texts.select(*DOCUMENT, TEXT).mapInArrow(run, schema)


def remove_repeats(
    docs: DataFrame, id_column: str, text_column: str, length: int = 200, keep: list[str] | None = None
) -> DataFrame:
    """Each document's bytes without those in a repeated passage.

    A passage is ``length`` bytes of UTF-8 in a row that also start anywhere
    else, in another document or the same; all its occurrences go. Passages
    never cross documents. Returns the columns ``keep`` (by default the id),
    then ``n_bytes``, ``spans`` (start and end of each removed stretch) and
    ``kept`` (the other bytes). A null text counts as empty. Rows that repeat
    an id each keep their own text; equal rows repeat each other's passages.
    """
    keep = keep or [id_column]
    document = [F.col(id_column).alias("row id"), F.hash(text_column).alias("row mark")]
    rows = docs.select(*dict.fromkeys([*keep, text_column]), *document)
    anchors = find_anchors(rows.withColumnRenamed(text_column, TEXT), length)
    # Stored, so that Spark can split the join where a passage is very common.
    repeated = written(anchors.groupBy("gram").count().where("count > 1").select("gram"))
    live = written(anchors.join(repeated, "gram"))
    start, end = F.col("place") - F.col("most"), F.col("place") - F.col("least") + length
    spans = live.drop("most", "least").join(repeated_around(rows, text_column, live, length), ["gram", "around"])
    spans = spans.groupBy(*DOCUMENT).agg(F.collect_set(F.struct(start.alias("start"), end.alias("end"))).alias("found spans"))
    rows = rows.join(spans, DOCUMENT, "left")

    def make():
        def analyse(texts, found):
            merged = [merge(spans or []) for spans in found]
            return [[len(t) for t in texts], merged, [without(t, s) for t, s in zip(texts, merged, strict=True)]]

        return analyse

    fields = [StructField("n_bytes", LongType()), StructField("spans", ArrayType(SPAN)), StructField("kept", BinaryType())]
    return map_texts(rows, keep, text_column, make, fields, also=["found spans"])


def merge(spans: list[dict]) -> list[dict]:
    """The union of spans, as stretches that don't touch."""
    merged = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
        else:
            merged.append({"start": start, "end": end})
    return merged


def without(text: bytes, spans: list[dict]) -> bytes:
    edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def repeated_around(rows: DataFrame, text_column: str, live: DataFrame, length: int) -> DataFrame:
    """Of an anchor's repeated passages, the first and the last.

    By ``gram`` and ``around``: ``most`` and ``least`` are the bytes between a
    passage's start and the anchor. All passages of an anchor overlap there, so
    these two bound what is repeated. Anchors without any are left out.

    The texts are joined with what is asked of them just as they are with the
    final spans, so that Spark shuffles them once for both.
    """
    one = F.min_by(F.struct(*DOCUMENT, "place"), F.struct("row mark", "place")).alias("one")
    kinds = written(live.groupBy("gram", "around", "most", "least").agg(F.count("*").alias("copies"), one))
    whole = kinds.where("copies > 1").select("gram", "around", "most", "least")
    groups = kinds.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1")
    asked = kinds.join(groups, "gram").select("one.*", "gram", "around", "most", "least", "kinds")
    anchor = F.struct("place", "gram", "around", "most", "least", "kinds")
    by_text = asked.groupBy(*DOCUMENT).agg(F.collect_set(anchor).alias("anchors"))
    contexts = read_contexts(rows.join(by_text, DOCUMENT, "left"), text_column, length)
    large = F.col("kinds") > GROUP_CONTEXTS
    found = whole.union(compare_sorted(contexts.where(~large), length))
    if not groups.where(large).isEmpty():
        found = found.union(compare_passages(contexts.where(large), length))
    return found.groupBy("gram", "around").agg(F.max("most").alias("most"), F.min("least").alias("least"))


CONTEXT = StructType(
    [*[StructField(n, LongType()) for n in ("gram", "around", "kinds")], StructField("ahead", BinaryType()), StructField("behind", BinaryType())]
)
FOUND = StructType(
    [StructField("gram", LongType()), StructField("around", LongType()), StructField("most", IntegerType()), StructField("least", IntegerType())]
)


def read_contexts(asked: DataFrame, text_column: str, length: int) -> DataFrame:
    """The bytes of each asked anchor's passages before it (``ahead``) and from it on (``behind``)."""

    def run(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(CONTEXT)
        for batch in batches:
            some = batch.filter(batch.column("anchors").is_valid())
            for part in slices([some]):
                rows = [
                    (a["gram"], a["around"], a["kinds"], text[a["place"] - a["most"] : a["place"]], text[a["place"] : a["place"] - a["least"] + length])
                    for text, anchors in zip(as_bytes(part.column(text_column)), part.column("anchors").to_pylist(), strict=True)
                    for a in anchors
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return asked.mapInArrow(run, CONTEXT)


def compare_sorted(contexts: DataFrame, length: int) -> DataFrame:
    """Repeated passages among the contexts of each gram, from their sorted suffixes.

    A task holds about ``GROUP_CONTEXTS`` contexts at a time, and at most as
    many again.
    """

    def groups(batches) -> Iterator[list]:
        rows = []
        for part in slices(batches):
            for row in zip(*(part.column(i).to_pylist() for i in (0, 1, 3, 4)), strict=True):
                if len(rows) >= GROUP_CONTEXTS and row[0] != rows[-1][0]:
                    yield rows
                    rows = []
                rows.append(row)
        if rows:
            yield rows

    def run(batches):
        import numpy as np
        import pyarrow as pa

        for rows in groups(batches):
            gram, around, ahead, behind = zip(*rows, strict=True)
            most, least = common_passages([a[::-1] for a in ahead], behind, length)
            hit = np.flatnonzero(most >= 0)
            columns = np.array(gram)[hit], np.array(around)[hit], most[hit].astype(np.int32), least[hit].astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=FOUND.names)

    return contexts.repartition("gram").sortWithinPartitions("gram").mapInArrow(run, FOUND)


def common_passages(ahead, behind, length: int):
    """For each context the most and least bytes before its anchor at which a
    passage starts that another context has too; -1 where there is none.

    Contexts share a passage that starts n bytes before the anchor if n bytes
    before it and ``length`` - n from it on agree. In sorted order, texts that
    share so many bytes are neighbours.
    """
    import numpy as np

    count = len(behind)
    most, least = np.full(count, -1), np.full(count, -1)
    left_rank, left_shared, left_size = sorted_suffixes(ahead, length - GRAM)
    right_rank, right_shared, right_size = sorted_suffixes(behind, length)
    for n in range(length - GRAM + 1):
        able = np.flatnonzero((left_size >= n) & (right_size >= length - n))
        if len(able) < 2:
            continue
        left = np.cumsum(left_shared < n)[left_rank[able]]
        right = np.cumsum(right_shared < length - n)[right_rank[able]]
        key = left * (count + 1) + right
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        hit = able[order[np.r_[same, False] | np.r_[False, same]]]
        most[hit] = n
        least[hit] = np.where(least[hit] < 0, n, least[hit])
    return most, least


def sorted_suffixes(strings, width: int):
    """Each string's rank, the bytes that each rank shares with the one before, and lengths."""
    import numpy as np

    table = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in strings), np.uint8).reshape(len(strings), width)
    order = np.array(deep_shallow_order(table), np.int64)
    shared = np.zeros(len(order), np.int64)
    for start in range(1, len(order), 4096):
        part = order[start - 1 : start + 4096]
        differ = table[part[1:]] != table[part[:-1]]
        shared[start : start + len(differ)] = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return rank, shared, np.array([len(s) for s in strings])


def deep_shallow_order(table) -> list[int]:
    """The rows of ``table`` in sorted order, by deep-shallow sorting.

    Multikey quicksort parts the rows by eight bytes at a time, down to
    ``SHALLOW`` bytes. Rows that agree so far, and small rests, go to a blind trie.
    """
    import numpy as np

    width = table.shape[1]
    keys = [np.ascontiguousarray(table[:, d : d + 8]).view(">u8")[:, 0].astype(np.uint64) for d in range(0, min(SHALLOW, width - 7), 8)]
    order: list[int] = []
    waiting = [(np.arange(len(table)), 0)]
    while waiting:
        rows, depth = waiting.pop()
        if len(rows) <= TRIE_STRINGS or depth == len(keys):
            order += blind_trie_order(rows.tolist(), [table[r].tobytes() for r in rows]) if len(rows) > 1 else rows.tolist()
            continue
        key = keys[depth][rows]
        pivot = np.partition(key, len(key) // 2)[len(key) // 2]
        parts = (rows[key > pivot], depth), (rows[key == pivot], depth + 1), (rows[key < pivot], depth)
        waiting += [part for part in parts if len(part[0])]
    return order


def blind_trie_order(names: list[int], strings: list[bytes]) -> list[int]:
    """``names`` in the order of their strings, which are equally long.

    Inner nodes hold the place at which strings first differ and a child for
    each byte there. A string goes down by these bytes alone, is compared once
    with the leaf it meets, and so finds where it belongs.
    """
    root: list = [strings[0], [names[0]]]  # a leaf: its string and names; an inner node: its place and children
    for name, string in zip(names[1:], strings[1:], strict=True):
        node = root
        while isinstance(node[0], int):
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        if node[0] == string:
            node[1].append(name)
            continue
        differ = int.from_bytes(node[0], "big") ^ int.from_bytes(string, "big")
        place, other = len(string) - (differ.bit_length() + 7) // 8, node[0]
        node = root
        while isinstance(node[0], int) and node[0] < place:
            node = node[1][string[node[0]]]
        if node[0] == place:
            node[1][string[place]] = [string, [name]]
        else:
            node[:] = [place, {other[place]: node[:], string[place]: [string, [name]]}]
    order, waiting = [], [root]
    while waiting:
        place, below = waiting.pop()
        if isinstance(place, int):
            waiting += [below[b] for b in sorted(below, reverse=True)]
        else:
            order += below
    return order


def compare_passages(contexts: DataFrame, length: int) -> DataFrame:
    """What :func:`compare_sorted` finds, for grams with very many contexts.

    Every passage of a context is hashed and counted by its hash, so the work
    spreads over all tasks however many contexts one gram has.
    """
    schema = StructType([*FOUND.fields[:2], StructField("ahead", IntegerType()), StructField("passage", LongType())])

    def run(batches):
        import pyarrow as pa
        from xxhash import xxh3_64_intdigest

        for part in slices(batches, 1 << 16):
            rows = [
                (gram, around, n, xxh3_64_intdigest((ahead + behind)[len(ahead) - n :][:length], n) - (1 << 63))
                for gram, around, ahead, behind in zip(*(part.column(i).to_pylist() for i in (0, 1, 3, 4)), strict=True)
                for n in range(max(0, length - len(behind)), len(ahead) + 1)
            ]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = pa.int64(), pa.int64(), pa.int32(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=schema.names)

    passages = contexts.mapInArrow(run, schema)
    repeated = passages.groupBy("gram", "ahead", "passage").count().where("count > 1").drop("count")
    shared = passages.join(repeated, ["gram", "ahead", "passage"])
    return shared.groupBy("gram", "around").agg(F.max("ahead").alias("most"), F.min("ahead").alias("least"))

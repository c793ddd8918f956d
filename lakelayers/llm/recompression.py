"""Remove passages that an earlier document already holds, by recompression.

Each text becomes a row of word names. Rounds then rename it: first short runs
of one word, then neighbouring pairs, become one symbol each. A symbol's name is
a hash of its parts, so all tasks give equal parts equal names without an
exchange. Whether two symbols merge depends on those two alone, and only short
ones merge; so equal passages end up with equal symbols but for a few words at
their ends.

Each passage is known by the longest symbol well inside it. Symbols that stand
in several documents with the same surroundings reveal where passages recur.
Where all that can be seen of a symbol's passages is equal, they all recur;
elsewhere each passage is compared by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from lakelayers.llm.texts import map_texts, slices, written

#: What tells documents apart: the id, and a hash of the text, as ids may repeat.
DOCUMENT = ["row id", "row mark"]
SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])


def rounds(length: int) -> tuple[list[int], int, int]:
    """The rounds for passages of ``length`` words, the margin and the longest symbol.

    A round is the length up to which symbols merge; the first one names runs.
    The outer ``margin`` words of a passage may lie in other symbols where the
    passage occurs again. At least half of a passage's words can start its symbol.
    """
    steps, margin, longest, size = [], 0, 1, 1
    while True:
        more = [size] * (3 if size == 1 else 2)
        wider = margin + size * len(more) + 2 * size * (size == 1)
        if length - 2 * wider - 2 * size + 1 < length / 2:
            return steps, margin, longest
        steps, margin, longest, size = steps + more, wider, 2 * size, 2 * size


def mixed(a, b):
    """Names for pairs of names, as unsigned 64-bit arrays."""
    import numpy as np

    x = a * np.uint64(0x9E3779B97F4A7C15) + np.atleast_1d(b ^ (b >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def renamed(names, firsts, steps: list[int]):
    """Names and starts of the symbols that the rounds leave.

    ``names`` holds the words of several documents in a row; ``firsts`` is true
    at each document's first word, which no symbol crosses.
    """
    import numpy as np

    starts, end = np.arange(len(names)), len(names)
    for number, longest in enumerate(steps):
        if len(names) < 2:
            break
        lengths = np.diff(starts, append=end)
        both = (lengths[:-1] <= longest) & (lengths[1:] <= longest) & ~firsts[starts[1:]]
        if number == 0:  # runs of exactly two
            equal = np.r_[False, both & (names[:-1] == names[1:]), False]
            merged = equal[1:-1] & ~equal[:-2] & ~equal[2:]
        else:
            side = (mixed(names, np.uint64(number)) >> np.uint64(40)) & np.uint64(1)
            merged = both & (side[:-1] == 0) & (side[1:] == 1)
        at = np.flatnonzero(merged)
        names = names.copy()
        names[at] = mixed(names[at], names[at + 1])
        left = np.r_[True, ~merged]
        names, starts = names[left], starts[left]
    return names, starts


def hashes_of(names, width: int):
    """A hash of each ``width`` names in a row."""
    import numpy as np

    whole, size = names, 1
    while 2 * size <= width:
        whole, size = mixed(whole[:-size], whole[size:]), 2 * size
    rest = width - size
    return mixed(whole[: len(whole) - rest], whole[rest:]) ^ np.uint64(width)


def key_symbols(names, firsts, length: int):
    """Every passage's start and hash, and the place and surroundings of its key symbol."""
    import numpy as np

    steps, margin, longest = rounds(length)
    count = len(names) - length + 1
    if count < 1:
        return [np.zeros(0, np.int64)] * 4
    symbols, starts = renamed(names, firsts, steps)
    rank = (np.uint64(longest) - np.diff(starts, append=len(names)).clip(max=longest).astype(np.uint64)) << np.uint64(56)
    least = np.full(len(names), np.iinfo(np.uint64).max)
    least[starts] = (((symbols >> np.uint64(8)) | rank) & ~np.uint64(0xFFFFFFFF)) | starts.astype(np.uint64)
    width, size = length - 2 * margin - longest + 1, 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[: len(least) - (width - size)], least[width - size :])
    place = (least[margin : margin + count] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    document = np.cumsum(firsts)
    whole = np.flatnonzero(document[:count] == document[length - 1 :])
    around = hashes_of(names, 2 * margin + longest)
    return whole, hashes_of(names, length)[whole], place[whole], around[place[whole] - margin]


def word_names(texts):
    """The name of every word in an Arrow column of texts, and the index of each text's first word.

    A word of up to eight bytes is named by these bytes, a longer one by a hash.
    """
    import numpy as np
    import pyarrow as pa

    column = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    text = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = (text != 32) & ((text < 9) | (text > 13))
    edges = np.zeros(len(text) + 1, bool)
    edges[offsets] = True
    before, after = np.r_[False, inside], np.r_[inside, False]
    starts, ends = np.flatnonzero(after & (edges | ~before)), np.flatnonzero(before & (edges | ~after))
    eights = np.ndarray((len(text) + 1,), "<u8", np.r_[text, np.zeros(8, np.uint8)], strides=(1,))

    def piece(starts, ends):
        unused = ((8 - np.minimum(ends - starts, 8)) * 8).astype(np.uint64)
        return (eights[starts] << unused) >> unused

    names = piece(starts, ends)
    long = np.flatnonzero(ends - starts > 8)
    at = starts[long] + 8
    while len(long):
        names[long] = mixed(names[long], piece(at, ends[long]))
        more = ends[long] > at + 8
        long, at = long[more], at[more] + 8
    return mixed(names, (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets)


def find_symbols(texts: DataFrame, length: int) -> DataFrame:
    """One row for each key symbol of the documents (``row id``, ``row mark`` and the text).

    ``symbol`` is a hash of the words that all passages of the symbol share,
    ``whole`` of all their words. The first of these ``passages`` starts at
    word ``start``, the others at the words that follow.
    """
    fields = [StructField(n, LongType()) for n in ("symbol", "whole", "start", "passages")]
    schema = StructType([texts.schema[c] for c in DOCUMENT] + fields)

    def run(batches):
        import numpy as np
        import pyarrow as pa

        for batch in slices(batches):
            names, offsets = word_names(batch.column(2))
            firsts = np.zeros(len(names) + 1, bool)
            firsts[offsets[:-1]] = True
            starts, hashes, places, around = key_symbols(names, firsts[:-1], length)
            turns = np.flatnonzero(np.diff(places, prepend=-1))
            count = np.diff(turns, append=len(places))
            rows = np.searchsorted(offsets, starts[turns], side="right") - 1
            whole = mixed(mixed(hashes[turns], hashes[turns + count - 1]), (places[turns] - starts[turns]).astype(np.uint64))
            whole = mixed(whole, count.astype(np.uint64))
            longs = [around[turns].view(np.int64), whole.view(np.int64), starts[turns] - offsets[rows], count]
            taken = [batch.column(i).take(pa.array(rows)) for i in range(2)]
            yield pa.RecordBatch.from_arrays(taken + [pa.array(x) for x in longs], names=schema.names)

    return texts.mapInArrow(run, schema)


def with_found(rows: DataFrame, found: DataFrame, column: str, *values: str) -> DataFrame:
    """``rows``, each with what was found in its document, as a list of structs in ``column``."""
    lists = found.groupBy(*DOCUMENT).agg(F.collect_set(F.struct(*values)).alias(column)).toDF("in id", "in mark", column)
    return rows.join(lists, F.col("row id").eqNullSafe(F.col("in id")) & (F.col("row mark") == F.col("in mark")), "left")


def read_passages(rows: DataFrame, text_column: str, asked: DataFrame, length: int) -> DataFrame:
    """A hash of each passage of the symbols ``asked``, with its document, symbol and ``start``."""
    schema = StructType([rows.schema[c] for c in DOCUMENT] + [StructField(n, LongType()) for n in ("symbol", "passage", "start")])
    inputs = with_found(rows.select(*DOCUMENT, text_column), asked, "asked", "symbol", "start", "passages")

    def run(batches):
        import numpy as np
        import pyarrow as pa

        for batch in slices(batches):
            part = batch.filter(batch.column("asked").is_valid())
            names, offsets = word_names(part.column(2))
            hashes = hashes_of(names, length) if len(names) >= length else names
            asked = part.column("asked").flatten()
            symbols, starts, counts = (asked.field(i).to_numpy() for i in range(3))
            rows = np.repeat(np.arange(part.num_rows), part.column("asked").value_lengths().to_numpy())
            rows, symbols, starts = (np.repeat(x, counts) for x in (rows, symbols, starts))
            starts = starts + np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
            longs = [symbols, hashes[starts + offsets[rows]].view(np.int64), starts]
            taken = [part.column(c).take(pa.array(rows)) for c in DOCUMENT]
            yield pa.RecordBatch.from_arrays(taken + [pa.array(x) for x in longs], names=schema.names)

    return inputs.drop("in id", "in mark").mapInArrow(run, schema)


def later(first: Column) -> Column:
    """Whether a row's document comes after the document ``first``; those without an id come last."""
    return first.isNotNull() & (F.col("row id").isNull() | (F.col("row id") > first))


def earliest(rows: DataFrame, *keys: str, more=()) -> DataFrame:
    """The ``first`` id for each key that another row comes after, and the aggregates ``more``.

    This is stored, so that Spark can split the joins with it where a key has many rows.
    """
    ids = [F.min("row id").alias("first"), F.max("row id").alias("last"), F.max(F.col("row id").isNull()).alias("no id")]
    return written(rows.groupBy(*keys).agg(*ids, *more).where("first < last OR first IS NOT NULL AND `no id`").drop("last", "no id"))


def covered_passages(rows: DataFrame, text_column: str, length: int) -> DataFrame:
    """Stretches of passages that an earlier document holds: the document, ``start`` and ``end``."""
    found = find_symbols(rows.select(*DOCUMENT, text_column), length)
    shared = earliest(found, "symbol", more=[(F.min("whole") != F.max("whole")).alias("differ")])
    found = written(found.join(shared, "symbol"))
    end = (F.col("start") + F.col("passages") + (length - 1)).alias("end")
    equal = found.where(~F.col("differ") & later(F.col("first"))).select(*DOCUMENT, "start", end)
    # Where passages differ, the first document with all of a symbol's passages covers the later ones.
    several = found.where("differ").drop("first", "differ")
    several = several.join(earliest(several, "symbol", "whole"), ["symbol", "whole"], "left")
    again = several.where(later(F.col("first"))).select(*DOCUMENT, "start", end)
    single = written(read_passages(rows, text_column, several.where(~later(F.col("first"))), length))
    single = single.join(earliest(single, "symbol", "passage"), ["symbol", "passage"]).where(later(F.col("first")))
    return equal.union(again).union(single.select(*DOCUMENT, "start", (F.col("start") + length).alias("end")))


def remove_later_copies(
    docs: DataFrame, id_column: str, text_column: str, length: int = 50, keep: list[str] | None = None
) -> DataFrame:
    """Each document's words without those of passages that stand in a document with a smaller id.

    A passage is ``length`` words in a row; words are what white space
    separates, unchanged. Passages never cross documents and are judged on the
    input. Returns the columns ``keep`` (by default the id), then ``n_words``,
    ``spans`` (first word and end of each removed stretch) and ``kept`` (the
    other words, joined by spaces).

    A null text has no words. Rows with one id do not clear each other; rows
    without an id come after all others and keep what only they share.
    """
    keep = keep or [id_column]
    document = [F.col(id_column).alias("row id"), F.xxhash64(text_column).alias("row mark")]
    rows = docs.select(*dict.fromkeys([*keep, text_column]), *document)
    rows = with_found(rows, covered_passages(rows, text_column, length), "found spans", "start", "end")

    def make():
        def analyse(texts, found):
            words = [t.split() for t in texts]
            merged = [merge(spans or []) for spans in found]
            return [[len(w) for w in words], merged, [without(w, s) for w, s in zip(words, merged, strict=True)]]

        return analyse

    fields = [StructField("n_words", LongType()), StructField("spans", ArrayType(SPAN)), StructField("kept", StringType())]
    return map_texts(rows, keep, text_column, make, fields, also=["found spans"])


def merge(spans: list[dict]) -> list[dict]:
    """Spans in order, with those that touch or overlap made one."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if out and span["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append({"start": span["start"], "end": span["end"]})
    return out


def without(words: list[bytes], spans: list[dict]) -> str:
    """The words outside the spans, joined by spaces."""
    kept, at = [], 0
    for span in spans:
        kept += words[at : span["start"]]
        at = span["end"]
    return b" ".join(kept + words[at:]).decode()

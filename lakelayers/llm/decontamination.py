"""Find benchmark text in training documents with a suffix automaton."""

from __future__ import annotations

from itertools import repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from lakelayers.llm.texts import WORD, map_texts, words_of

SPAN = StructType([StructField("first", IntegerType()), StructField("last", IntegerType())])
RESULT = [
    StructField("n_words", LongType()),
    StructField("spans", ArrayType(SPAN)),
    StructField("items", ArrayType(StringType())),
]
AUTOMATON_WORDS = 50_000


class SuffixAutomaton:
    """All runs of words of several items, and the items that hold each window.

    A window is ``window`` words of an item in a row, or all words of a shorter
    item.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window, self.word_ids = window, {}
        self.next, self.link, self.length = [{}], [-1], [0]
        numbered = [(name, [self.word_ids.setdefault(w, len(self.word_ids)) for w in words]) for name, words in items if words]
        self.shortest = min((min(window, len(ids)) for _, ids in numbered), default=window)
        for _, ids in numbered:
            last = 0
            for word in ids:
                last = self._extend(last, word)
        self.top = self._top_states()
        self.names = [set() for _ in self.next]
        self.short = [[] for _ in self.next]
        for name, ids in numbered:
            self._name(name, ids)
        for state in self._by_length():
            if state:
                self.short[state] = self.short[state] + self.short[self.link[state]]
        pairs = {a * len(self.word_ids) + b for _, ids in numbered for a, b in zip(ids, ids[1:], strict=False)}
        self.pairs = sorted(pairs)

    def _new(self, length: int, link: int, follow: dict[int, int]) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _extend(self, last: int, word: int) -> int:
        """The state of the text read so far and ``word``, made if it is missing."""
        if word in self.next[last]:
            return self._split(last, word)
        state, at = self._new(self.length[last] + 1, 0, {}), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            self.link[state] = self._split(at, word)
        return state

    def _split(self, at: int, word: int) -> int:
        """The state that ``word`` leads to, parted from longer contexts if it has any."""
        target = self.next[at][word]
        if self.length[target] == self.length[at] + 1:
            return target
        copy = self._new(self.length[at] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _by_length(self) -> list[int]:
        return sorted(range(len(self.next)), key=self.length.__getitem__)

    def _top_states(self) -> list[int]:
        """For each state the one that holds its last ``window`` words."""
        top = list(range(len(self.next)))
        for state in self._by_length()[1:]:
            if self.length[self.link[state]] >= self.window:
                top[state] = top[self.link[state]]
        return top

    def _name(self, name: str | None, ids: list[int]) -> None:
        state = 0
        for at, word in enumerate(ids, 1):
            state = self.next[state][word]
            if at >= self.window:
                self.names[self.top[state]].add(name)
        if len(ids) < self.window:
            while self.length[self.link[state]] >= len(ids):
                state = self.link[state]
            self.short[state].append((len(ids), name))

    def hits(self, ids):
        """Where windows end in word ids, their lengths and their items' names.

        Words that occur nowhere in the items have id -1. Only stretches whose
        neighbouring words also stand side by side in an item are read.
        """
        import numpy as np

        if self.shortest > 1:
            left = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
            keys = ids[left].astype(np.int64) * len(self.word_ids) + ids[left + 1]
            pairs = np.array(self.pairs, np.int64)
            place = np.minimum(np.searchsorted(pairs, keys), max(len(pairs) - 1, 0))
            left = left[pairs[place] == keys] if len(pairs) else left[:0]
        else:
            left = np.flatnonzero(ids >= 0)
        breaks = np.flatnonzero(np.diff(left) > 1) + 1
        starts, ends = np.r_[0, breaks], np.r_[breaks, len(left)]
        enough = ends - starts >= max(1, self.shortest - 1)
        for start, end in zip(starts[enough], ends[enough], strict=True):
            first, last = int(left[start]), int(left[end - 1]) + (self.shortest > 1)
            yield from self._read(first, ids[first : last + 1].tolist())

    def _read(self, first: int, ids: list[int]):
        state = matched = 0
        for at, word in enumerate(ids, first):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            state = self.next[state].get(word, 0)
            matched = matched + 1 if state else 0
            if matched >= self.window:
                yield at, self.window, self.names[self.top[state]]
            for length, name in self.short[state]:
                if length <= matched:
                    yield at, length, (name,)


def scan(
    docs: DataFrame, benchmark: DataFrame, id_column: str, text_column: str, item_id: str, item_text: str,
    window: int = 10, keep: list[str] | None = None,
) -> DataFrame:
    """Which words of each document lie in a window of a benchmark item.

    A word is a run of digits, letters a-z and characters beyond ASCII, after
    A-Z became lower case. Returns the columns ``keep`` (by default the id),
    then ``n_words``, ``spans`` (first and last word of each stretch that is
    hit, from 0) and ``items`` (the ids of items with a window there, sorted,
    each once). A null text or item has no words; an item without an id hits
    words but isn't listed.

    A benchmark of over ``AUTOMATON_WORDS`` words is split over several
    automata. Documents stream through one after the other, so no task holds
    more than one.
    """
    keep = keep or [id_column]
    found = docs.withColumns({"spans": F.array().cast(RESULT[1].dataType), "items": F.array().cast(RESULT[2].dataType)})
    for part in _parts(benchmark.select(F.col(item_id).cast("string"), item_text)):
        shared = docs.sparkSession.sparkContext.broadcast(part)
        found = map_texts(
            found, [*dict.fromkeys([*keep, text_column])], text_column, _matcher(shared, window), RESULT, also=["spans", "items"]
        )
    return found.select(*[c for c in keep if c not in {f.name for f in RESULT}], *[f.name for f in RESULT])


def _parts(items: DataFrame):
    """The items' words, in parts that fit in one automaton; one part at least."""
    part, size = [], 0
    for name, text in items.toLocalIterator():
        words = words_of((text or "").encode())
        if part and size + len(words) > AUTOMATON_WORDS:
            yield part
            part, size = [], 0
        part.append((name, words))
        size += len(words)
    yield part


def _matcher(shared, window: int):
    def make():
        import numpy as np

        automaton = SuffixAutomaton(shared.value, window)

        def analyse(texts, spans, items):
            words = [words_of(t) for t in texts]
            counts = [len(w) for w in words]
            starts = np.cumsum([0, *(n + 1 for n in counts)])
            ids = np.full(starts[-1], -1, np.int32)
            for start, found in zip(starts, words, strict=False):
                ids[start : start + len(found)] = np.fromiter(map(automaton.word_ids.get, found, repeat(-1)), np.int32, len(found))
            edge, named = np.zeros(len(ids) + 1, np.int32), {}
            for at, length, names in automaton.hits(ids):
                edge[at - length + 1] += 1
                edge[at + 1] -= 1
                named.setdefault(int(np.searchsorted(starts, at, "right")) - 1, set()).update(names)
            spans, items = list(spans), list(items)
            for row, names in named.items():
                hit = np.cumsum(edge[starts[row] : starts[row + 1]]) > 0
                for span in spans[row]:
                    hit[span["first"] : span["last"] + 1] = True
                turns = np.flatnonzero(np.diff(np.r_[False, hit, False])).reshape(-1, 2)
                spans[row] = [{"first": int(a), "last": int(b) - 1} for a, b in turns]
                items[row] = sorted({*items[row], *names} - {None})
            return [counts, spans, items]

        return analyse

    return make


def hit_words():
    """The number of words in ``spans``."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def remove(
    docs: DataFrame, benchmark: DataFrame, id_column: str, text_column: str, item_id: str, item_text: str,
    window: int = 10, max_coverage: float = 0.8,
) -> DataFrame:
    """Documents without the benchmark text in them.

    Stretches of words in a window are cut out, with what stands between their
    words. A document with over ``max_coverage`` of its words in such stretches
    goes. Other documents stay as they are, as do columns and their order.
    """
    found = scan(docs, benchmark, id_column, text_column, item_id, item_text, window, keep=docs.columns)
    found = found.where(hit_words() <= max_coverage * F.col("n_words"))

    def make():
        return lambda texts, spans: [[cut(t, s) if s else t for t, s in zip(texts, spans, strict=True)]]

    kept = StructField("text kept", StringType())
    cleaned = map_texts(found, docs.columns, text_column, make, [kept], also=["spans"])
    text = F.when(F.col(text_column).isNotNull(), F.col("text kept")).alias(text_column)
    return cleaned.select(*[text if c == text_column else F.col(c) for c in docs.columns])


def cut(text: bytes, spans: list[dict]) -> bytes:
    """``text`` without the words of each span."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for span in spans:
        kept.append(text[at : places[span["first"]][0]])
        at = places[span["last"]][1]
    return b"".join([*kept, text[at:]])

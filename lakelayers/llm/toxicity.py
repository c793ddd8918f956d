"""Toxic spans and document scores from a linear-chain conditional random field.

The field gives each word one of two tags, clean or toxic. A word's evidence
depends on the word and its beginnings, the tags' transitions on their
neighbours. Forward-backward sums give each word's probability of being toxic;
a logistic curve over them, fitted on the labelled documents, scores the text.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import cache
from math import exp, lgamma, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from lakelayers.llm.texts import WORD, map_texts, sampled, words_of

STEMS = (3, 4, 5, 6)
BLOCK = 128
CHAIN = 200_000
CACHED_WORDS = 300_000
MIN_HASHES = 64
LEAST_DOCUMENTS = 3
CHANCE = 1e-3
SPAN = StructType(
    [StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("probability", DoubleType())]
)


def features(word: bytes) -> list[bytes]:
    """The word, and its first bytes with a mark behind them."""
    return [word, *(word[:n] + b"*" for n in STEMS if n <= len(word))]


@dataclass
class Field:
    """Weights of features, of each pair of tags, of the first tag and of the document score."""

    weights: dict[bytes, float]
    steps: list[list[float]]
    first: list[float]
    scale: tuple[float, float, float]


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label: str, per_label: int = 3000,
    max_chars: int = 20_000,
) -> list[tuple[bytes, int]]:
    """Texts and labels of about ``per_label`` documents of each label.

    Only documents of up to ``max_chars`` characters are taken, which bounds
    what the driver holds. Labels are sampled before they meet the texts.
    """
    chosen = sampled(labels.select(id_column, label), label, per_label)
    rows = docs.select(id_column, text_column).join(F.broadcast(chosen), id_column)
    rows = rows.where(F.length(text_column) <= max_chars).select(F.col(text_column).cast("binary"), F.col(label).cast("int"))
    return [(bytes(text), int(toxic)) for text, toxic in rows.toLocalIterator()]


def first_copies(word_sets: list[set[bytes]]) -> list[bool]:
    """Whether each set of words is no near-copy of an earlier one.

    Near-copies agree in three quarters of ``MIN_HASHES`` min-hashes at least,
    as sets do that share about three quarters of their words.
    """
    import numpy as np
    from xxhash import xxh64_intdigest

    rng = np.random.default_rng(0)
    factors, shifts = rng.integers(0, 1 << 63, (2, MIN_HASHES, 1), np.uint64) * np.uint64(2) + np.uint64(1)
    kept, size, first = np.zeros((len(word_sets), MIN_HASHES), np.uint32), 0, []
    for words in word_sets:
        hashes = np.fromiter(map(xxh64_intdigest, words or {b""}), np.uint64)
        mixed = ((hashes ^ (hashes >> np.uint64(32))) * factors + shifts) >> np.uint64(32)
        kept[size] = mixed.min(axis=1)
        new = not ((kept[:size] == kept[size]).sum(axis=1) >= MIN_HASHES * 3 // 4).any()
        size += new
        first.append(new)
    return first


def toxic_features(documents: list[tuple[list[bytes], int]]) -> set[bytes]:
    """Features that mark a word of a toxic document as toxic.

    They occur in ``LEAST_DOCUMENTS`` toxic documents at least and 20 times as
    often in toxic as in clean ones, and would hardly (``CHANCE``) be in so many
    toxic ones if they had nothing to do with the label. How many toxic
    documents there are in all doesn't matter, so rare insults and small
    languages have their features too. Near-copies with one label count once.
    """
    counts, sizes = (Counter(), Counter()), [0, 0]
    for label in (0, 1):
        word_sets = [{*words} for words, toxic in documents if toxic == label]
        for kinds, new in zip(word_sets, first_copies(word_sets), strict=True):
            if new:
                sizes[label] += 1
                counts[label].update({f for w in kinds for f in features(w)})
    clean, rate, share = counts[0], sizes[0] / max(1, sizes[1]), sizes[1] / max(1, sum(sizes))
    often = ((f, n, clean[f]) for f, n in counts[1].items() if n >= LEAST_DOCUMENTS and n * rate >= 20 * clean[f])
    return {f for f, n, others in often if chance_of(n, n + others, share) <= CHANCE}


@cache
def chance_of(least: int, count: int, share: float) -> float:
    """The chance that ``least`` or more of ``count`` draws hit, each with chance ``share``."""
    ways = lambda k: lgamma(count + 1) - lgamma(k + 1) - lgamma(count - k + 1)
    return sum(exp(ways(k) + k * log(share) + (count - k) * log(1 - share)) for k in range(least, count + 1))


def train(sample: list[tuple[bytes, int]], rounds: int = 60) -> Field | None:
    """Fit the field to labelled documents; None unless both labels occur."""
    import numpy as np

    same: dict[bytes, bytes] = {}  # equal words share one object
    documents = [([same.setdefault(w, w) for w in words_of(text)], toxic) for text, toxic in sample]
    if len({toxic for _, toxic in documents}) < 2:
        return None
    marks = toxic_features(documents)
    kinds: dict[bytes, int] = {}
    tokens = np.fromiter((kinds.setdefault(w, len(kinds)) for words, _ in documents for w in words), np.int32)
    lengths = np.array([len(words) for words, _ in documents])
    owner = np.repeat(np.arange(len(documents), dtype=np.int32), lengths)
    starts = np.zeros(len(tokens), bool)
    starts[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
    marked = np.array([any(f in marks for f in features(w)) for w in kinds], bool)
    toxic_documents = np.array([toxic for _, toxic in documents], bool)
    tags = (marked[tokens] & toxic_documents[owner]).astype(np.int8)
    del documents

    found = Counter(f for w in kinds for f in features(w))
    names = {f: i for i, f in enumerate(f for f, n in found.items() if n > 1 or f in marks)}
    del found
    listed = (i for w, k in kinds.items() for f in features(w) if f in names for i in (k, names[f]))
    pairs = np.fromiter(listed, np.int64).reshape(-1, 2)
    inner = np.flatnonzero(~starts)
    steps_seen = np.bincount(2 * tags[inner - 1] + tags[inner], minlength=4).reshape(2, 2)
    first_seen = np.bincount(tags[starts], minlength=2)
    tag_seen = np.bincount(tokens, tags, len(kinds))

    size = len(names)
    x = np.concatenate([np.zeros(size), [0, -3, 0, 0, 0, -3.0]])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for k in range(1, rounds + 1):
        emission = np.bincount(pairs[:, 0], x[pairs[:, 1]], len(kinds))
        probability, steps, first = forward_backward(emission[tokens], starts, x[size : size + 4].reshape(2, 2), x[size + 4 :])
        residual = tag_seen - np.bincount(tokens, probability, len(kinds))
        change = np.concatenate(
            [np.bincount(pairs[:, 1], residual[pairs[:, 0]], size), (steps_seen - steps).ravel(), first_seen - first]
        ) - 0.1 * x
        mean, square = 0.9 * mean + 0.1 * change, 0.99 * square + 0.01 * change**2
        x = x + 0.3 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    emission = np.bincount(pairs[:, 0], x[pairs[:, 1]], len(kinds))
    steps, first = x[size : size + 4].reshape(2, 2), x[size + 4 :]
    probability, *_ = forward_backward(emission[tokens], starts, steps, first)
    scale = fit_scale(document_sums(probability, owner, len(lengths)), toxic_documents)
    weights = {f: float(x[i]) for f, i in names.items() if abs(x[i]) > 1e-3}
    return Field(weights, steps.tolist(), first.tolist(), scale)


def forward_backward(emission, starts, steps, first):
    """Each word's probability of the toxic tag, and expected counts of tag pairs and first tags.

    ``emission`` is a word's log-odds for toxic; ``starts`` marks the first
    words of documents, which are read in groups of about ``CHAIN`` words.
    """
    import numpy as np

    edges = np.flatnonzero(starts)
    cuts = [0, *edges[np.flatnonzero(np.diff(edges // CHAIN)) + 1].tolist(), len(emission)]
    parts = [read_chains(emission[a:b], starts[a:b], steps, first) for a, b in zip(cuts, cuts[1:], strict=False)]
    return np.concatenate([p for p, _, _ in parts]), sum(pairs for _, pairs, _ in parts), sum(firsts for *_, firsts in parts)


def read_chains(emission, starts, steps, first):
    """What :func:`forward_backward` returns, for some documents.

    A chain is a product of 2 x 2 matrices, so it is cut
    into blocks whose products are made side by side, joined one after the
    other, and then refined within all blocks at once.
    """
    import numpy as np

    count = len(emission)
    if not count:
        return np.zeros(0), np.zeros((2, 2)), np.zeros(2)
    width = -(-count // BLOCK)

    def laid(values, rest):
        padded = np.full(width * BLOCK, rest, float)
        padded[:count] = values
        return np.ascontiguousarray(padded.reshape(width, BLOCK).T)

    odds, begin = np.exp(np.clip(laid(emission, 0), -30, 30)), laid(starts, 1) > 0
    steps, first = np.exp(steps), np.exp(first)
    move = [[np.where(begin, first[j], steps[i][j]) * (odds if j else 1) for j in (0, 1)] for i in (0, 1)]
    a, b, c, d = np.ones(width), np.zeros(width), np.zeros(width), np.ones(width)
    for t in range(BLOCK):
        p, q, r, s = move[0][0][t], move[0][1][t], move[1][0][t], move[1][1][t]
        a, b, c, d = a * p + b * r, a * q + b * s, c * p + d * r, c * q + d * s
        total = a + b + c + d
        a, b, c, d = a / total, b / total, c / total, d / total
    ahead, behind = np.empty(width), np.empty(width)
    products = list(zip(a.tolist(), b.tolist(), c.tolist(), d.tolist(), strict=True))
    share = 0.5
    for k, (p, q, r, s) in enumerate(products):
        ahead[k] = share
        clean, toxic = (1 - share) * p + share * r, (1 - share) * q + share * s
        share = toxic / (clean + toxic)
    share = 0.5
    for k in range(width - 1, -1, -1):
        behind[k] = share
        p, q, r, s = products[k]
        clean, toxic = (1 - share) * p + share * q, (1 - share) * r + share * s
        share = toxic / (clean + toxic)
    before = np.empty((BLOCK, width))
    for t in range(BLOCK):
        before[t] = ahead
        clean = (1 - ahead) * move[0][0][t] + ahead * move[1][0][t]
        toxic = (1 - ahead) * move[0][1][t] + ahead * move[1][1][t]
        ahead = toxic / (clean + toxic)
    after = np.empty((BLOCK, width))
    for t in range(BLOCK - 1, -1, -1):
        after[t] = behind
        clean = (1 - behind) * move[0][0][t] + behind * move[0][1][t]
        toxic = (1 - behind) * move[1][0][t] + behind * move[1][1][t]
        behind = toxic / (clean + toxic)
    joint = [[(before if i else 1 - before) * move[i][j] * (after if j else 1 - after) for j in (0, 1)] for i in (0, 1)]
    total = joint[0][0] + joint[0][1] + joint[1][0] + joint[1][1]
    probability = (joint[0][1] + joint[1][1]) / total
    expected = np.array([[(joint[i][j] / total)[~begin].sum() for j in (0, 1)] for i in (0, 1)])
    probability = probability.T.ravel()[:count]
    toxic_first = probability[starts].sum()
    return probability, expected, np.array([starts.sum() - toxic_first, toxic_first])


def document_sums(probability, owner, count: int):
    """For each document the sum of its words' probabilities, and the largest."""
    import numpy as np

    largest = np.zeros(count)
    np.maximum.at(largest, owner, probability)
    clear = np.where(probability >= 0.05, probability, 0)  # else long clean texts add up to something
    return np.log1p(np.bincount(owner, clear, count)), largest


def fit_scale(sums, toxic) -> tuple[float, float, float]:
    """Logistic regression of the label on a document's sums, by Newton steps."""
    import numpy as np

    x = np.column_stack([*sums, np.ones(len(toxic))])
    weights = np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = (x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(3)
        weights += np.linalg.solve(slope, x.T @ (toxic - p) - 0.5 * weights)
    return tuple(weights.tolist())


class Evidence(dict):
    """Words' log-odds for the toxic tag, worked out when first asked for."""

    def __init__(self, weights: dict[bytes, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        return found


def score(docs: DataFrame, id_column: str, text_column: str, field: Field | None, keep: list[str] | None = None) -> DataFrame:
    """``score`` (0 to 1) and toxic ``spans`` of each whole text.

    Spans hold first and last-plus-one character and the highest probability of
    neighbouring words that are more likely toxic than not. A null text counts
    as empty; an empty text gets what a text without any toxic word gets. With
    no field, every score is 0. Other columns named in ``keep`` stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def make():
        import numpy as np

        own = shared.value
        evidence = Evidence(own.weights) if own else None

        def analyse(texts):
            if own is None:
                return [[0.0] * len(texts), [[] for _ in texts]]
            words = [words_of(t) for t in texts]
            lengths = np.array([len(w) for w in words], np.int64)
            emission = np.fromiter((e for w in words for e in map(evidence.__getitem__, w)), float, lengths.sum())
            firsts = np.cumsum(lengths) - lengths
            starts = np.zeros(len(emission), bool)
            starts[firsts[lengths > 0]] = True
            probability, *_ = forward_backward(emission, starts, np.array(own.steps), np.array(own.first))
            sums = document_sums(probability, np.repeat(np.arange(len(texts)), lengths), len(texts))
            scores = 1 / (1 + np.exp(-(own.scale[0] * sums[0] + own.scale[1] * sums[1] + own.scale[2])))
            spans = [
                toxic_spans(t, probability[a : a + n]) if top >= 0.5 else []
                for t, a, n, top in zip(texts, firsts, lengths, sums[1], strict=True)
            ]
            return [scores, spans]

        return analyse

    fields = [StructField("score", DoubleType()), StructField("spans", ArrayType(SPAN))]
    return map_texts(docs, keep or [id_column], text_column, make, fields)


def toxic_spans(text: bytes, probability) -> list[dict]:
    """Stretches of words with a probability of 0.5 or more, by characters."""
    import numpy as np

    places = [m.span() for m in WORD.finditer(text)]
    turns = np.flatnonzero(np.diff(np.r_[False, probability >= 0.5, False])).reshape(-1, 2)
    spans, at, characters = [], 0, 0
    for a, b in turns:
        start, end = places[a][0], places[b - 1][1]
        characters += len(text[at:start].decode("utf-8", "replace"))
        inside = len(text[start:end].decode("utf-8", "replace"))
        spans.append({"start": characters, "end": characters + inside, "probability": float(probability[a:b].max())})
        characters, at = characters + inside, end
    return spans

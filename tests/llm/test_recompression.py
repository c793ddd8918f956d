import random

import pyarrow as pa
import pytest

from lakelayers.llm import recompression


def brute(rows, length):
    """The words that each row keeps, by looking up every passage; None sorts last."""
    order = lambda i: (i is None, i or 0)
    words = [(t or "").split() for _, t in rows]
    first = {}
    for (i, _), own in zip(rows, words, strict=True):
        for s in range(len(own) - length + 1):
            passage = tuple(own[s : s + length])
            first[passage] = min(first.get(passage, order(i)), order(i))
    for (i, _), own in zip(rows, words, strict=True):
        hit = [False] * len(own)
        for s in range(len(own) - length + 1):
            if first[tuple(own[s : s + length])] < order(i):
                hit[s : s + length] = [True] * length
        yield " ".join(w for w, h in zip(own, hit, strict=True) if not h)


def made(seed, length, count=80):
    """Texts that share passages of about ``length`` words, with runs and repeating phrases."""
    rng = random.Random(seed)
    words = lambda n: [rng.choice("a b c d e f g h é 你好".split()) * rng.randint(1, 2) for _ in range(n)]
    pool = [words(3 * length) for _ in range(4)] + [["so"] * 3 * length, ["to", "and", "fro"] * length]

    def part():
        source = rng.choice(pool)
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(length // 2, 2 * length)]

    gaps = [" ", "\n", " \t", "  "]
    texts = [rng.choice(["", " "]) + rng.choice(gaps).join(sum((rng.choice([part, lambda: words(5)])() for _ in range(rng.randint(0, 6))), [])) for _ in range(count)]
    rows = list(enumerate(texts)) + [(200, None), (201, ""), (202, " "), (203, texts[3]), (7, texts[9]), (7, texts[7]), (None, texts[5]), (None, texts[6] + " end")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("length", [4, 12, 50, 120])
def test_removal_agrees_with_brute_force(spark, length):
    rows = made(length, length)
    docs = spark.createDataFrame([(i, t, "x", k) for k, (i, t) in enumerate(rows)], "id long, text string, spans string, k int")
    found = {r.k: r.kept for r in recompression.remove_later_copies(docs.repartition(5), "id", "text", length, keep=["k"]).collect()}
    assert found == dict(enumerate(brute(rows, length)))


def test_rounds_leave_room_for_a_symbol():
    for length in range(1, 400):
        steps, margin, longest = recompression.rounds(length)
        assert length - 2 * margin - longest + 1 >= longest
    assert len(recompression.rounds(50)[0]) >= 5


def test_words_are_named_alike():
    texts = ["one two", None, "", "one", " two\tseventeen letters", "seventeen letters\x0bseventeen lettert\u00a0 one\n", "sevente", "x" * 100, "x" * 101]
    names, firsts = recompression.word_names(pa.array(texts)[1:])
    words = [w for t in texts[1:] for w in (t or "").encode().split()]
    assert len(names) == len(words) and firsts.tolist()[:4] == [0, 0, 0, 1] and firsts[-1] == len(words)
    assert len(set(zip(names.tolist(), words, strict=True))) == len(set(words)) == len(set(names.tolist()))


def test_empty_table(spark):
    assert recompression.remove_later_copies(spark.createDataFrame([], "id long, text string"), "id", "text").count() == 0

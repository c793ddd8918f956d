import random
from collections import Counter

from lakelayers.llm import repeats


def brute(texts, length):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        hit = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                hit[i : i + length] = b"\1" * length
        yield bytes(b for b, h in zip(text, hit) if not h), sum(h and (i == 0 or not hit[i - 1]) for i, h in enumerate(hit))


def made(seed, count=60):
    """Documents with shared passages of every length around 48 bytes, cut anywhere."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdé", k=rng.randint(1, 6)))
    pool = [" ".join(word() for _ in range(60)) for _ in range(4)]

    def part():
        text = rng.choice(pool)
        start = rng.randrange(len(text))
        return text[start : start + rng.randint(20, 90)]

    texts = ["".join(rng.choice([part, word])() for _ in range(rng.randint(0, 12))) for _ in range(count)]
    return [*texts, None, "", "ab" * 40, "z" * 47, "y" * 48, "x" * 49, texts[3], texts[3] + "!", texts[5][1:]]


def check(spark, seed):
    texts = made(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, spans string")
    found = {r.id: (bytes(r.kept), len(r.spans)) for r in repeats.remove_repeats(docs, "id", "text", 48).collect()}
    assert found == dict(enumerate(brute(texts, 48)))


def test_removal_agrees_with_brute_force(spark):
    check(spark, 1)


def test_removal_of_very_common_passages_agrees(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_CONTEXTS", 3)
    check(spark, 2)


def test_deep_shallow_order_is_sorted():
    import numpy as np

    rng = np.random.default_rng(3)
    rows = [bytes(rng.integers(97, 99, 60, np.uint8)) for _ in range(300)]
    rows += [rows[0][:50] + bytes(rng.integers(0, 3, 10, np.uint8)) for _ in range(200)] + rows[:40]
    order = repeats.deep_shallow_order(np.frombuffer(b"".join(rows), np.uint8).reshape(-1, 60))
    assert sorted(order) == list(range(len(rows))) and [rows[i] for i in order] == sorted(rows)


def test_repeated_rows_and_ids(spark):
    rng = random.Random(9)
    long = "".join(rng.choices("abcdefgh", k=300))
    docs = spark.createDataFrame([(1, long), (1, long), (1, long[::-1]), (None, "short")], "id long, text string")
    found = sorted((r.n_bytes, len(r.kept)) for r in repeats.remove_repeats(docs, "id", "text", 200).collect())
    assert found == [(5, 5), (300, 0), (300, 0), (300, 300)]


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "id long, text string"), "id", "text").count() == 0

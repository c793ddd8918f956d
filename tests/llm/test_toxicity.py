import itertools
import random

import numpy as np
import pytest
import xxhash

from lakelayers.llm import toxicity


def test_marginals_agree_with_all_tag_sequences(monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK", 4)
    monkeypatch.setattr(toxicity, "CHAIN", 6)
    rng = np.random.default_rng(1)
    lengths, steps, first = [5, 1, 8, 3], rng.normal(size=(2, 2)), rng.normal(size=2)
    emission = rng.normal(size=sum(lengths))
    starts = np.zeros(len(emission), bool)
    starts[np.cumsum([0, *lengths[:-1]])] = True
    expected, pairs, at = [], np.zeros((2, 2)), 0
    for n in lengths:
        total, marginal, seen = 0, np.zeros(n), np.zeros((2, 2))
        for tags in itertools.product((0, 1), repeat=n):
            moves = list(zip(tags, tags[1:]))
            weight = np.exp(first[tags[0]] + sum(steps[m] for m in moves) + np.dot(tags, emission[at : at + n]))
            total += weight
            marginal += weight * np.array(tags)
            for m in moves:
                seen[m] += weight
        expected += list(marginal / total)
        pairs += seen / total
        at += n
    found = toxicity.forward_backward(emission, starts, steps, first)
    assert found[0] == pytest.approx(expected) and found[1] == pytest.approx(pairs)


def test_held_out_documents_and_spans(spark):
    # Invented texts; "grumbo" and its endings stand in for insults.
    rng = random.Random(2)
    plain = lambda: [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}n{rng.randint(0, 9)}" for _ in range(rng.randint(5, 60))]
    rows = []
    for i in range(400):
        words = plain()
        for _ in range(i % 2 * 2):
            words.insert(rng.randrange(len(words)), f"Grumbo{rng.choice('xyzuv')}")
        rows.append((i, " ".join(words), i % 2))
    docs = spark.createDataFrame(rows, "id long, text string, toxic int")
    field = toxicity.train(toxicity.labelled_sample(docs, docs.where("id < 300"), "id", "text", "toxic"))
    for row in toxicity.score(docs, "id", "text", field).where("id >= 300").collect():
        assert (row.score >= 0.5) == bool(row.id % 2)
        text = rows[row.id][1]
        assert all("Grumbo" in text[s["start"] : s["end"]] for s in row.spans) and bool(row.spans) == bool(row.id % 2)
    odd = spark.createDataFrame([(1, None, 3.0), (2, "", 3.0), (3, "é" * 50_000, 3.0)], "id long, text string, score double")
    assert all(0 <= r.score < 0.5 for r in toxicity.score(odd, "id", "text", field).collect())


def invented(count, insult=lambda i: b""):
    """Word lists made up for the test: a word that all share, others, and perhaps an insult."""
    rng = random.Random(3)
    return [[b"shared", *(b"%d" % rng.randrange(10**6) for _ in range(12)), *insult(i).split()] for i in range(count)]


def test_only_near_copies_count_once():
    texts = invented(40)
    assert all(toxicity.first_copies([{*t} for t in texts]))
    long = {b"%d" % i for i in range(200)}
    assert toxicity.first_copies([long, long | {b"more"}, set(), set(), {b"0"}]) == [True, False, True, False, True]
    # The word with the smallest hash stands in all texts, and yet each of them counts.
    smallest = min((b"%d" % i for i in range(10**5)), key=xxhash.xxh64_intdigest)
    insulting = [[smallest, *t] for t in invented(60, lambda i: b"grumbo")]
    assert b"grumbo" in toxicity.toxic_features([(t, 1) for t in insulting] + [([smallest, *t], 0) for t in texts * 2])


def test_rare_insults_count_however_many_toxic_documents_there_are():
    toxic = invented(1500, lambda i: b"grumbo" if i >= 15 else b"zwackel")
    found = toxicity.toxic_features([(t, 1) for t in toxic] + [(t[:-1], 0) for t in invented(1600)[100:]])
    assert {b"grumbo", b"zwackel"} <= found and b"shared" not in found
    assert toxicity.chance_of(2, 3, 0.5) == pytest.approx(0.5) and toxicity.chance_of(9000, 9400, 0.5) < 1e-9


def test_without_labels_every_score_is_zero(spark):
    docs = spark.createDataFrame([(1, "a b")], "id long, text string")
    assert toxicity.train([(b"a", 1)]) is None
    assert toxicity.score(docs, "id", "text", None).first().score == 0
    assert toxicity.score(docs.limit(0), "id", "text", None).count() == 0

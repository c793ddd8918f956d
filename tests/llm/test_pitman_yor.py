import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakelayers.llm import pitman_yor


@pytest.fixture(scope="module")
def corpus():
    """Two invented languages, told apart by their short words."""
    rng = random.Random(4)
    kinds = [(["the", "of"], ["house", "river", "stone"]), (["le", "de"], ["maison", "fleuve", "pierre"])]
    texts = [" ".join(rng.choice(rng.choice(kinds[i % 2])) for _ in range(rng.randint(5, 60))) for i in range(120)]
    return [*texts, None, "", "The THE the", texts[0], "unheard words the house " * 3]


def test_counts_and_base_score_are_exact(spark, corpus):
    rows = [(i, t, "x") for i, t in enumerate(corpus)]
    docs = spark.createDataFrame(rows, "id long, text string, score string").repartition(5)
    model, seating = pitman_yor.train(docs.where("id < 120"), "text")
    words = lambda t: [*(t or "").lower().split(), "\n"]
    counts = Counter(w for t in corpus[:120] for w in words(t))
    assert (model.total, model.words) == (sum(counts.values()), len(counts))
    found = {r.id: r for r in pitman_yor.score(docs, "id", "text", model, seating).collect()}
    assert len(found) == len(corpus)
    for i, text in enumerate(corpus):
        base = sum(math.log10((counts[w] + 0.5) / (model.total + 0.5 * (len(counts) + 1))) for w in words(text))
        assert found[i].n_tokens == len(words(text)) and found[i].n_known == sum(w in counts for w in words(text))
        assert found[i].base_score == pytest.approx(base)
    assert sum(found[i].score for i in range(120)) > sum(found[i].base_score for i in range(120))


def test_probabilities_add_up_and_ways_agree(spark, corpus, monkeypatch):
    docs = spark.createDataFrame([(t,) for t in corpus[:120]], "text string")
    model, seating = pitman_yor.train(docs, "text")
    words = [*sorted({w for t in corpus[:120] for w in t.split()}), "unheard"]
    pairs = ["", *words, *(f"{a} {b}" for a in words for b in words)]
    texts = spark.createDataFrame(list(enumerate(pairs)), "id long, text string")
    frequent = {r.id: r.score for r in pitman_yor.score(texts, "id", "text", model, seating).collect()}
    monkeypatch.setattr(pitman_yor, "FREQUENT_WORDS", 2)
    monkeypatch.setattr(pitman_yor, "FREQUENT_PAIRS", 2)
    joined = {r.id: r.score for r in pitman_yor.score(texts, "id", "text", model, seating).collect()}
    assert joined == pytest.approx(frequent, abs=1e-4)
    # Scores of "a b" over those of "a" are the chances of b after a, but for a factor of each word that leaves
    # eigenvalues as they are. The largest one is 1 where the chances after every word add up to 1.
    score = {t: 10 ** frequent[i] for i, t in enumerate(pairs)}
    after = [[score[""], *(score[w] for w in words)], *([1, *(score[f"{a} {b}"] / score[a] for b in words)] for a in words)]
    assert max(abs(np.linalg.eigvals(np.array(after)))) == pytest.approx(1, abs=1e-6)


@pytest.mark.parametrize("held", [20, 10**6])
def test_texts_of_the_training_need_no_joins_for_what_occurs_once(spark, held, monkeypatch):
    rng = random.Random(5)
    texts = [" ".join(f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(30)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    model, seating = pitman_yor.train(docs.where("id < 40"), "text")
    scores = lambda *told: {r.id: r[1:] for r in pitman_yor.score(docs, "id", "text", model, seating, *told).collect()}
    joined = scores()
    monkeypatch.setattr(pitman_yor, "FREQUENT_WORDS", held)
    monkeypatch.setattr(pitman_yor, "FREQUENT_PAIRS", held)
    sent, stored = [], pitman_yor.kept
    monkeypatch.setattr(pitman_yor, "kept", lambda rows: sent.append(stored(rows)) or sent[-1])
    found = scores(F.col("id") < 40)
    assert all(found[i] == pytest.approx(joined[i]) for i in range(60))
    # Only words and pairs that occur more often can be left to joins.
    words = [[*t.split(), "\n"] for t in texts[:40]]
    often = Counter(w for t in words for w in t)
    pairs = Counter(p for t in words for p in zip(["\n", *t], t))
    several = sum(max(often[a], often[b], pairs[a, b]) > 1 for t in words for a, b in zip(["\n", *t], t))
    asked = sent[0].where("key IS NOT NULL").join(sent[0].where("id < 40").select("row no"), "row no").count()
    assert asked <= (several if held < 10**6 else 0) < sum(map(len, words)) or asked == 0


def test_word_order_counts(spark):
    docs = spark.createDataFrame([("river flows north",)] * 20 + [("stone falls south",)] * 20, "text string")
    model, seating = pitman_yor.train(docs, "text")
    texts = spark.createDataFrame([(0, "river flows north"), (1, "north flows river"), (2, "river falls north")], "id long, text string")
    found = {r.id: r.score for r in pitman_yor.score(texts, "id", "text", model, seating).collect()}
    assert found[0] > found[1] + 2 and found[0] > found[2] + 2


def test_empty_corpus(spark):
    none = spark.createDataFrame([], "id long, text string")
    model, seating = pitman_yor.train(none, "text")
    assert pitman_yor.score(none, "id", "text", model, seating).count() == 0
    one = pitman_yor.score(spark.createDataFrame([(1, "a")], none.schema), "id", "text", model, seating).first()
    assert (one.n_tokens, one.n_known) == (2, 0) and math.isfinite(one.score)

"""The corpus stages on rows whose ids repeat or are missing."""

import random

import corpus_pipeline


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(8)
    text = lambda: " ".join(f"w{rng.randrange(10_000)}" for _ in range(80))
    twice, copied, alone, tail, other = text(), text(), text(), text(), text()
    rows = [(1, twice), (1, twice), (None, copied), (3, copied), (None, alone), (None, f"{other} {tail}"), (5, f"{tail} {text()}"), (5, text())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, kept.collect()), key=key) == sorted([rows[0], *rows[3:]], key=key)
    cut = {(r.doc_id, r.text) for r in corpus_pipeline.cut_repeats(spark, kept, "").collect()}
    assert {(1, twice), (3, copied), (None, alone)} < cut and len(cut) == 6
    assert not any(tail in t for _, t in cut)

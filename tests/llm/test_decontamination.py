import random
import re

from lakelayers.llm import decontamination

WORDS = re.compile(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute(text, items, window):
    own, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            for j in range(len(own) - size + 1):
                if own[j : j + size] == item[i : i + size]:
                    hit.update(range(j, j + size))
                    names.add(name)
    return len(own), sorted(hit), sorted(n for n in names if n is not None)


def made(seed, window):
    rng = random.Random(seed)
    text = lambda n: " ".join(rng.choices(["The", "cat;", "sät", "on", "9", "mats"], k=n))
    items = [(str(i), text(rng.randint(window - 2, 3 * window))) for i in range(12)]
    items += [("none", None), (None, text(window + 1)), ("0", text(window)), ("blank", " ,")]
    docs = [text(rng.randint(0, 60)) for _ in range(20)] + [None, "", "...", items[0][1] + " tail " * 500, items[0][1]]
    return docs + [f"Start. {x[1]} End" for x in items if x[1]], items


def check(spark, window, seed=2):
    texts, items = made(seed, window)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item string, text string")
    for row in decontamination.scan(docs, benchmark, "id", "text", "item", "text", window).collect():
        hit = [w for s in row.spans for w in range(s["first"], s["last"] + 1)]
        assert (row.n_words, hit, row["items"]) == brute(texts[row.id], items, window)


def test_scan_agrees_with_brute_force(spark):
    check(spark, 6)
    check(spark, 2)


def test_split_benchmark_gives_the_same(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", 30)
    check(spark, 5)


def test_empty_benchmark_and_documents(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "id long, text string"), spark.createDataFrame([], "i long, t string")
    row = decontamination.scan(docs, items, "id", "text", "i", "t").first()
    assert (row.n_words, row.spans, row["items"]) == (2, [], [])
    assert decontamination.scan(docs.limit(0), docs, "id", "text", "id", "text").count() == 0


def test_remove_cuts_passages_and_drops_copies(spark):
    item = "one two three four five six seven eight nine ten eleven"
    texts = [f"Before, ü {item.upper()}; after it all.", item, "Clean  text\nstays.", None, ""]
    docs = spark.createDataFrame([("x", i, t) for i, t in enumerate(texts)], "spans string, id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item long, text string")
    left = decontamination.remove(docs, benchmark, "id", "text", "item", "text")
    assert left.columns == docs.columns
    assert {r.id: r.text for r in left.collect()} == {0: "Before, ü ; after it all.", 2: texts[2], 3: None, 4: ""}

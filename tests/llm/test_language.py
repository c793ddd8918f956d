import random

from lakelayers.llm import language


def test_held_out_documents(spark):
    rng = random.Random(3)
    alphabets = {"aa": "abcde ", "bb": "vwxyé "}
    rows = [(i, "".join(rng.choices(alphabets[n], k=rng.randint(20, 300))) + "a", n) for i in range(60) for n in alphabets]
    docs = spark.createDataFrame(rows, "id long, text string, lang string")
    network = language.train(language.labelled_sample(docs.where("id < 40"), "text", "lang"), hidden=6, rounds=80)
    found = language.predict(docs.where("id >= 40").withColumnRenamed("lang", "score"), "id", "text", network).collect()
    assert [r.lang_pred for r in found] == [n for i, _, n in rows if i >= 40] and all(0.5 < r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 .—"), (4, "abc " * 20_000)], "id long, text string")
    assert [r.lang_pred for r in language.predict(odd, "id", "text", network).collect()] == ["und"] * 3 + ["aa"]
    assert [r.lang_pred for r in language.predict(odd, "id", "text", language.train([])).collect()] == ["und"] * 4


def test_backpropagation_agrees_with_differences():
    import numpy as np

    rng = np.random.default_rng(0)
    layer = {n: rng.normal(0, 0.5, s) for n, s in (("inputs", (256, 9)), ("gates", (3, 6)), ("candidate", (3, 3)))}
    bytes_read, slope, trace = rng.integers(0, 4, (5, 2)), rng.normal(size=(5, 2, 3)), []
    language.read(layer, bytes_read, True, trace)
    change = language.learn(layer, bytes_read, trace, slope)
    for name, place in (("inputs", (2, 1)), ("inputs", (1, 4)), ("inputs", (0, 8)), ("gates", (1, 4)), ("candidate", (2, 0))):
        value, sums = layer[name][place], []
        for step in (1e-2, -1e-2):
            layer[name][place] = value + step
            sums.append((language.read(layer, bytes_read, True) * slope).sum())
        layer[name][place] = value
        assert abs((sums[0] - sums[1]) / 2e-2 - change[name][place]) < 1e-2

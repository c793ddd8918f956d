import random

import xxhash

from lakelayers.llm import simhash
from lakelayers.llm.components import connected_components


def brute_fingerprint(text, words=3):
    tokens = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    runs = [b" ".join(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))] if tokens else []
    hashes = [xxhash.xxh64(r, seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_components_agree_with_brute_force(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["Ab", "cd", "éf", "gh", "i"], k=rng.randint(60, 900))) for _ in range(25)]
    texts += [t + " tail" for t in texts[:12]] + [t + " other end" for t in texts[:12]]
    texts += [None, "", " \n", "one", "one two", "ONE two", texts[3], texts[3], "long " * 50_000]
    docs = spark.createDataFrame([(i + 7, t, 1) for i, t in enumerate(texts)], "id long, text string, component int")
    prints = {i + 7: brute_fingerprint(t) for i, t in enumerate(texts)}
    expected = brute_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    rows = simhash.near_duplicates(docs, "id", "text").collect()
    assert {r.id: r.fingerprint & (2**64 - 1) for r in rows} == prints
    assert {r.id: r.component_id for r in rows} == expected
    assert len(set(expected.values())) < len(texts) - 12


def close_prints(spark, count, seed):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(40)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(count)}
    points = [(p - 2**64 if p >> 63 else p, i) for i, p in enumerate(sorted(prints))]
    return points, spark.createDataFrame(points, "fingerprint long, first_id long")


def test_split_shards_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_POINTS", 12)
    points, table = close_prints(spark, 20, 3)
    found = {r.node: r.component for r in connected_components(simhash.close_points(table, 3)).collect()}
    prints = {i: p & (2**64 - 1) for p, i in points}
    expected = brute_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: found.get(i, i) for i in prints} == expected


def test_tree_finds_all_pairs_of_a_large_shard():
    import numpy as np

    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**64, 30, np.uint64)
    prints = np.unique(np.concatenate([centres ^ (np.uint64(1) << rng.integers(0, 64, 30, np.uint64)) for _ in range(40)]))
    pairs = {(min(a, b), max(a, b)) for x, y in simhash.tree_pairs(prints, np.arange(len(prints)), 3) for a, b in zip(x, y)}
    near = np.argwhere(np.triu(np.bitwise_count(prints[:, None] ^ prints) <= 3, 1))
    assert pairs == {tuple(p) for p in near}


def test_chain_and_star_components(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(9, 9), (8, 7), (7, 8)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    chain, star = {i: 100 for i in range(100, 161)}, {i: 5 for i in [5, *range(200, 260)]}
    assert found == chain | star | {7: 7, 8: 7}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "id long, text string"), "id", "text").count() == 0

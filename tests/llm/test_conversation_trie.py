import hashlib
import random
from collections import defaultdict

import pytest

from lakelayers.llm import conversation_trie

COLUMNS = "conv_id long, turn int, role string, text string, path string, depth string"


def brute(conversations):
    """The tree's rows, by listing every prefix of every conversation."""
    members = defaultdict(list)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(i)
    within = lambda node: [n for n in members if n[: len(node)] == node]
    children = lambda node: [n for n in within(node) if len(n) == len(node) + 1]
    for node, ids in members.items():
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        yield (
            min(ids),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(ids),
            len(children(node)),
            sum(not children(n) for n in within(node)),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in within(node) if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )


@pytest.mark.parametrize("block", [3, 4096])
def test_tree_agrees_with_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_trie, "IDS", block)
    rng = random.Random(block)
    turn = lambda: (rng.choice(["user", ""]), rng.choice(["Hi", "é", "", "1 2"]))  # made-up chat turns
    conversations = {i: tuple(turn() for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 12]))) for i in rng.sample(range(-50, 5000), 150)}
    long = next(t for t in conversations.values() if len(t) == 12)
    conversations |= {6000: long, 6001: long, 6002: long[:10], 6003: (*long[:7], ("user", "other")), 6004: (*long, *long)}
    rows = [(i, None, "not", "a turn", "x", "y") for i in conversations]
    rows += [(i, p, r or None, t or None, "x", "y") for i, turns in conversations.items() for p, (r, t) in enumerate(turns)]
    rows += [(None, 0, "user", "no id", "x", "y")]
    rng.shuffle(rows)
    found = conversation_trie.prefix_tree(spark.createDataFrame(rows, COLUMNS))
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(brute(conversations), key=key)


def test_empty_table(spark):
    found = conversation_trie.prefix_tree(spark.createDataFrame([], COLUMNS))
    assert found.count() == 0 and len(found.columns) == 8

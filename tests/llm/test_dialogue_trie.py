"""The tree of conversation beginnings against a dictionary of all prefixes. All turns are made up for the tests."""

import random

import pytest

from patronlens.llm import dialogue_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string"


def plain(conversations):
    """Every node as (conv_id, depth, parent's conv_id, members, children, leaves, saved characters, first end)."""
    through = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            through.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children = {p: [q for q in through if len(q) == len(p) + 1 and q[: len(p)] == p] for p in through}

    def below(p):
        return [p, *(x for q in children[p] for x in below(q))]
    return {(min(ids), len(p), min(through[p[:-1]]) if p else None, len(ids), len(children[p]),
             sum(not children[q] for q in below(p)), sum((len(through[q]) - 1) * len(q[-1][1]) for q in below(p) if q),
             min((i for i in ids if tuple(conversations[i]) == p), default=None))
            for p, ids in through.items()}


@pytest.mark.parametrize("range_rows", [100_000, 25, 3])
def test_nodes_equal_all_prefixes(spark, monkeypatch, range_rows):
    monkeypatch.setattr(trie, "RANGE_ROWS", range_rows)
    draw = random.Random(range_rows)
    conversations = {i: [(draw.choice("us"), draw.choice(["", "a", "bcd"])) for _ in range(draw.randrange(6))] for i in range(150)}
    conversations |= {i: [("u", "long")] * 40 for i in range(200, 230)} | {i: [("u", "long")] * (i - 240) for i in range(250, 270)}
    rows = [(i, t, *turn) for i, turns in conversations.items() for t, turn in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = trie.sequences(spark.createDataFrame(rows, SCHEMA), ids)
    got = [tuple(r) for r in trie.nodes(found).collect()]
    want = plain(conversations)
    assert len(got) == len(want) and set(got) == want
    same = {r.conv_id: r.same_as for r in trie.members(found).collect()}
    assert same == {i: min(j for j in conversations if conversations[j] == conversations[i]) for i in conversations}


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "Hi"), (2, 0, "", ""), (2, 1, "user", "Hi"), (None, 0, "user", "lost"),
            (3, 0, "user", "x" * 200_000), (3, 0, "user", "x" * 200_000)]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as key", "2 as depth")
    got = {(r.conv_id, r.depth): (r.n_convs, r.saved_chars) for r in trie.nodes(trie.sequences(turns)).collect()}
    assert got == {(1, 0): (3, 2), (1, 1): (2, 2), (1, 2): (2, 2), (3, 1): (1, 0), (3, 2): (1, 0)}
    assert trie.nodes(trie.sequences(turns.limit(0))).count() == 0

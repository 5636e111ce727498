"""The tree of conversation openings against a direct construction.  All chat turns are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from macropanel.llm import conversation_trie as CT


def expected(conversations: dict) -> set:
    members: dict = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {node: [n for n in members if len(n) == len(node) + 1 and n[:-1] == node] for node in members}

    def below(node):
        parts = [below(n) for n in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)

    return {(min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), *below(node),
             sha256(",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node)).encode()).hexdigest()) for node, ids in members.items()}


def corpus(seed: int) -> dict:
    """Conversations over few turns, so that many share openings; a third are the same; some have no turns."""
    rng = random.Random(seed)
    turns = [(r, t) for r in ("user", "assistant", "") for t in ("", "hi", "héllo", "漢字", "a longer made-up answer")]
    made = {rng.randrange(-50, 10**6) * 7: rng.choices(turns, k=rng.randrange(9)) for _ in range(300)}
    return made | {i: turns[:4] for i in range(4000, 4200)} | {1: [], 2: []}


@pytest.mark.parametrize("widest", [CT.WIDEST, 64])  # a full sketch proves nothing and must not change the result
def test_tree_equals_direct_construction(spark, monkeypatch, widest):
    monkeypatch.setattr(CT, "WIDEST", widest)
    conversations = corpus(3)
    got = CT.conversation_trie(spark.createDataFrame(list(conversations.items()), f"conv_id long, turns {CT.TURNS}").repartition(5)).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == expected(conversations)


def test_turns_in_order(spark):
    rows = spark.createDataFrame([(1, 2, "b", "2"), (1, None, None, "0"), (1, 1, "a", None), (2, 5, "x", "y")], "conv_id long, turn int, role string, text string")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in CT.gather_turns(rows).collect()}
    assert got == {1: [("", "0"), ("a", ""), ("b", "2")], 2: [("x", "y")]}


def test_odd_tables(spark):
    shape = f"conv_id long, turns {CT.TURNS}, depth int"
    assert CT.conversation_trie(spark.createDataFrame([], shape)).count() == 0
    odd = spark.createDataFrame([(None, [("u", "x")], 1), (5, None, 1), (5, None, 1), (6, [None, ("u", None)], 2), (7, [("", ""), ("u", "")], 3)], shape)
    got = {tuple(r)[:7] for r in CT.conversation_trie(odd).collect()}
    assert got == {(5, 0, None, 3, 1, 1, 0), (6, 1, 5, 2, 1, 1, 0), (6, 2, 6, 2, 0, 1, 0)}

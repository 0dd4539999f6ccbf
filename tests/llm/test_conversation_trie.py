"""The prefix tree against counting every prefix, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from shopbeat.llm import conversation_trie as trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def brute_force(talks: dict[int, tuple]) -> list[tuple]:
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[talks[conv][:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
            leaves[node[:depth]] += not children[node]
    return sorted(
        (convs[0], len(node), members[node[:-1]][0] if node else -1, len(convs), children[node], leaves[node],
         saved[node], hashlib.sha256(",".join(str(c) for c in convs if len(talks[c]) == len(node)).encode()).hexdigest())
        for node, convs in members.items())


def grown(turns, conversations=None):
    rows = trie.conversation_trie(turns, conversations).collect()
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in rows)


@pytest.mark.parametrize("slice_,batch", [(1_000, 500_000), (3, 40)])
def test_equals_counting_prefixes(spark, monkeypatch, slice_, batch):
    monkeypatch.setattr(trie, "SLICE", slice_)
    monkeypatch.setattr(trie, "BATCH_TURNS", batch)
    rng = random.Random(slice_)
    talks = {c: tuple((rng.choice(["user", ""]), rng.choice(["hé", "x", ""])) for _ in range(rng.choice([1, 4, 12])))
             for c in range(150)}
    talks |= {c: talks[3] + talks[7] for c in range(150, 230)}  # one very common conversation
    talks |= {c: talks[150][:c % 7] for c in range(230, 250)}
    rows = [(c, turn, role or None, text or None, "x") for c, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert grown(spark.createDataFrame(rows, TURNS), ids) == brute_force(talks)


def test_gaps_null_turns_and_repeated_rows(spark):
    rows = [(1, None, "user", "a", ""), (1, 5000, "user", "b", ""), (1, 9000, "user", "b", ""),
            (2, 0, "user", "a", ""), (2, 1, "user", "b", ""), (2, 1, "user", "b", ""), (None, 0, "user", "a", "")]
    talk = (("user", "a"), ("user", "b"), ("user", "b"))
    assert grown(spark.createDataFrame(rows, TURNS)) == brute_force({1: talk, 2: talk})


def test_no_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert grown(none) == []
    ids = spark.createDataFrame([(4,), (3,), (4,), (None,)], "conv_id long")
    assert grown(none, ids) == brute_force({3: (), 4: ()})


def test_two_fattest_numbers():
    assert [trie.fattest(*x) for x in ((0, 1), (0, 7), (4, 7), (5, 7), (7, 12), (8, 11))] == [1, 4, 6, 6, 8, 10]

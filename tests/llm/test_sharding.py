"""Shards against brute force, on small rows made up for the test."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from shopbeat.llm import sharding

DOC = "doc_id long, text string, shard string, rows long"


def best(sizes, shards):
    """The smallest largest run over every way to cut ``sizes``."""
    n = len(sizes)
    return min(max(sum(sizes[a:b]) for a, b in zip((0, *cut), (*cut, n)))
               for cut in combinations(range(n + 1), shards - 1) if list(cut) == sorted(cut))


@pytest.mark.parametrize("seed", range(8))
def test_capacity_and_cuts_are_the_best(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(1, 60, rng.integers(3, 11))
    sizes[rng.integers(len(sizes))] *= 5
    capacity = sharding.smallest_capacity(sizes, 3)
    assert capacity == best(sizes.tolist(), 3)
    cuts = sharding.even_cuts(sizes, 3, capacity)
    assert cuts == sorted(cuts)
    assert max(part.sum() for part in np.split(sizes, cuts)) == capacity


def placed(spark, texts, shards):
    docs = spark.createDataFrame([(n, text, "x", 7) for n, text in enumerate(texts)], DOC)
    found = sharding.shard_documents(docs, shards)
    assert found.columns == ["doc_id", "text", "rows", "shard", "slot"]
    rows = found.collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    homes = {}
    for r in rows:
        assert homes.setdefault(r["text"] or "", r["shard"]) == r["shard"]
    return rows


def test_copies_stay_together_and_sizes_are_even(spark, monkeypatch):
    monkeypatch.setattr(sharding, "FIRST_BITS", 2)  # so that bins must be split
    monkeypatch.setattr(sharding, "MOST_BINS", 64)
    monkeypatch.setattr(sharding, "SLOT_ROWS", 10)  # and shards are numbered in parts
    texts = [f"text {n % 150} " + "é" * (n % 150 % 40) for n in range(300)] + [None, "", None]
    rows = placed(spark, texts, 4)
    sizes = [sum(len((r["text"] or "").encode()) + 1 for r in rows if r["shard"] == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * 2 * 90


def test_a_large_group_of_copies_has_its_own_shard(spark):
    rows = placed(spark, ["copy " * 20] * 100 + [f"other {n}" for n in range(200)], 3)
    assert {r["shard"] for r in rows if r["text"].startswith("copy")} == {0}
    assert {r["shard"] for r in rows if r["text"].startswith("other")} == {1, 2}


def test_few_or_no_documents(spark):
    placed(spark, ["a", "a"], 8)
    placed(spark, [], 8)

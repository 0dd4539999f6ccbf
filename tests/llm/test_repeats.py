"""Repeated passages and strings against brute force, on small texts made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from shopbeat.llm import repeats, substring_dedup, suffix_dedup


def texts(seed: int) -> list[tuple[int, str | None]]:
    """Texts that share passages, with empty, null, periodic and repeated ones among them."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(rng.choice([3, 40, 400]))]
    rows: list[tuple[int, str | None]] = [(-1, None), (-2, ""), (-3, "aa " * 60), (-4, "é😀 " * 40)]
    for i in range(40):
        text = [rng.choice(words) for _ in range(rng.choice([0, 3, 30, 90]))]
        other = (rng.choice(rows)[1] or "").split()
        at = rng.randrange(len(other) + 1)
        rows.append((i, " ".join(text[:9] + other[at : at + rng.randrange(60)] + text[9:])))
    rng.shuffle(rows)
    return rows


def without_later(rows, width):
    first: dict = {}
    for i, text in sorted(rows, key=lambda row: row[0]):
        words = (text or "").split()
        for j in range(len(words) - width + 1):
            first.setdefault(tuple(words[j : j + width]), (i, j))
    for i, text in rows:
        words = (text or "").split()
        gone = set()
        for j in range(len(words) - width + 1):
            if first[tuple(words[j : j + width])] < (i, j):
                gone.update(range(j, j + width))
        yield i, " ".join(w for j, w in enumerate(words) if j not in gone), len(words), len(gone)


def without_repeated(rows, width):
    bodies = [(i, (text or "").encode()) for i, text in rows]
    seen = Counter(body[j : j + width] for _, body in bodies for j in range(len(body) - width + 1))
    for i, body in bodies:
        gone = set()
        for j in range(len(body) - width + 1):
            if seen[body[j : j + width]] > 1:
                gone.update(range(j, j + width))
        kept = bytes(b for j, b in enumerate(body) if j not in gone)
        yield i, kept, len(body), len(gone), sum(j - 1 not in gone for j in gone)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_removals_match_brute_force(spark, seed):
    rows = texts(seed)
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as start", "2 as spans").repartition(3)
    got = {tuple(r) for r in substring_dedup.remove_repeated_passages(df, 9, 4).collect()}
    assert got == set(without_later(rows, 9))
    got = {(r[0], bytes(r[1]), *r[2:]) for r in suffix_dedup.remove_repeated_strings(df, 30, 10).collect()}
    assert got == set(without_repeated(rows, 30))


def test_crowded_keys_take_the_same_decisions(spark):
    rows = texts(4)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    cut = repeats.Windows(substring_dedup._words, np.uint64, 9, 4, keep_first=True)

    def covered(crowd):
        found = repeats.repeated_spans(df, cut, substring_dedup.later_occurrences(9), crowd).collect()
        return {r["doc_id"]: {w for s in r["spans"] or () for w in range(s["start"], s["start"] + s["windows"])} for r in found}

    assert covered(1) == covered(20_000)


def test_empty_table_and_repeated_row(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert substring_dedup.remove_repeated_passages(empty).collect() == []
    assert suffix_dedup.remove_repeated_strings(empty).collect() == []
    text = " ".join(map(str, range(30)))
    twice = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert [r["n_removed"] for r in substring_dedup.remove_repeated_passages(twice).collect()] == [0, 0]

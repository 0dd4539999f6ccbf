"""Span hashes against sums in whole numbers, and on the alternating texts that defeat simpler hashes."""

from __future__ import annotations

import numpy as np

from shopbeat.llm import textarrays as ta
from shopbeat.llm.quality_rules import measure
from shopbeat.llm.substring_dedup import remove_repeated_passages


def alternating(n: int, first: str, second: str) -> str:
    """The Thue-Morse sequence over two letters: its halves are each other's complement at every size."""
    return "".join((first, second)[bin(i).count("1") % 2] for i in range(n))


def test_products_and_spans():
    rng = np.random.default_rng(1)
    a, b = (np.append(rng.integers(0, 2**61 - 1, 500), [0, 2**61 - 2]).astype(np.uint64) for _ in range(2))
    assert ta._times(a, b).tolist() == [x * y % (2**61 - 1) for x, y in zip(a.tolist(), b.tolist())]
    data = rng.integers(0, 3, 400).astype(np.uint8)
    hashes = ta.SpanHashes(data)
    starts, ends = rng.integers(0, 200, 3000), rng.integers(200, 400, 3000)
    seen = {}
    for start, end, value in zip(starts, ends, hashes.spans(starts, ends)):
        assert seen.setdefault(data[start:end].tobytes(), value) == value
    assert len(set(seen.values())) == len(seen)
    assert (hashes.windows(7) == hashes.spans(np.arange(394), np.arange(7, 401))).all()


def test_alternating_words_and_lines_differ(spark):
    one, other = alternating(1024, "a", "b"), alternating(1024, "b", "a")
    shared = [f"w{n}" for n in range(19)]
    docs = [(1, " ".join([*shared, one])), (2, " ".join([*shared, other])), (3, " ".join([*shared, one]))]
    found = remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r["doc_id"]: r["n_removed"] for r in found.collect()} == {1: 0, 2: 0, 3: 20}
    text = np.frombuffer(f"{one}\n{other}\n{one}".encode(), np.uint8)
    assert measure(text, np.array([0, len(text)]))[4][0] == 1

"""Finds benchmark passages in training documents with suffix arrays.

Each slice of training text gets an array of its suffixes in word order, limited to suffixes that can
match: those whose first words open some benchmark window. Every benchmark suffix is looked up by binary
search; equal suffixes lie together, so one range gives all places of a passage, and neighbouring places
join into the longest verbatim matches. The training texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopbeat.llm import textarrays as ta

_MATCH = "struct<item_id:string,start:bigint,length:bigint>"
_FOUND = f"doc_id long, n_words long, matches array<{_MATCH}>"


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, word hashes and row bounds of each slice."""
    for first, data, bounds in ta.text_slices(texts):
        data = ta.LOWER[data]
        starts, ends, rows = ta.word_bounds(data, bounds, ta.ALNUM)
        yield first, ta.word_symbols(data, starts, ends), rows


def _keys(words: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` words from each place as byte strings that sort in one order."""
    return np.ascontiguousarray(words[at[:, None] + np.arange(width)].astype(">u8")).view(f"S{8 * width}").ravel()


class _Suffixes:
    """All windows of one width over some benchmark items."""

    def __init__(self, width: int, items: np.ndarray, words: np.ndarray, at: np.ndarray):
        self.width, self.items, self.at = width, items, at
        self.keys = _keys(words, at, width)
        self.hashes = np.unique(ta.SpanHashes(words).spans(at, at + width))
        self.marks = np.zeros(1 << 16, bool)
        self.marks[self.hashes & np.uint64(0xFFFF)] = True

    def matches(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Item, row, start and length of the longest verbatim matches in a slice."""
        windows = ta.SpanHashes(words).windows(self.width)
        at = np.flatnonzero(self.marks[windows & np.uint64(0xFFFF)])
        at = at[np.isin(windows[at], self.hashes)]
        row = np.searchsorted(rows, at, "right") - 1
        at = at[at + self.width <= rows[1:][row]]
        array = _keys(words, at, self.width)
        order = np.argsort(array, kind="stable")
        low, high = (np.searchsorted(array[order], self.keys, side) for side in ("left", "right"))
        query = np.repeat(np.arange(len(low)), high - low)
        place = at[order][ta.ranges(low, high - low)]
        item, offset = self.items[query], place - self.at[query]
        order = np.lexsort((place, offset, item))
        item, offset, place = item[order], offset[order], place[order]
        row = np.searchsorted(rows, place, "right") - 1
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(item) != 0) | (np.diff(offset) != 0) | (np.diff(place) != 1) | (np.diff(row) != 0)
        head = np.flatnonzero(new)
        length = np.diff(np.append(head, len(order))) + self.width - 1
        return item[head], row[head], place[head] - rows[row[head]], length


def _suffixes(texts: list[str], window: int) -> list[_Suffixes]:
    """Benchmark suffixes by width: full windows, and whole items of fewer words."""
    slices = list(_words(pa.array(texts, pa.string())))
    if not slices:
        return []
    words = np.concatenate([hashes for _, hashes, _ in slices])
    sizes = np.concatenate([np.diff(rows) for _, _, rows in slices])
    starts = np.cumsum(sizes) - sizes
    widths = np.minimum(sizes, window)
    found = []
    for width in np.unique(widths[widths > 0]):
        items = np.flatnonzero(widths == width)
        counts = sizes[items] - width + 1
        found.append(_Suffixes(int(width), np.repeat(items, counts), words, ta.ranges(starts[items], counts)))
    return found


def _scan(texts: DataFrame, items: list, window: int) -> DataFrame:
    """The matches of some benchmark items in every document."""
    names = np.array([None if row[0] is None else str(row[0]) for row in items], object)
    passages = texts.sparkSession.sparkContext.broadcast([row[1] for row in items])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes = _suffixes(passages.value, window)
        for batch in batches:
            for first, words, rows in _words(batch.column(1)):
                count = len(rows) - 1
                found = [part.matches(words, rows) for part in suffixes]
                item, row, start, length = (
                    np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found, strict=True)
                ) if found else (np.zeros(0, np.int64),) * 4
                order = np.argsort(row, kind="stable")
                edges = np.append(0, np.cumsum(np.bincount(row, minlength=count))).astype(np.int32)
                matches = pa.StructArray.from_arrays(
                    [pa.array(names[item[order]], pa.string()), pa.array(start[order]), pa.array(length[order])],
                    ["item_id", "start", "length"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, count), pa.array(np.diff(rows)),
                     pa.ListArray.from_arrays(edges, matches)], ["doc_id", "n_words", "matches"])

    return texts.mapInArrow(run, _FOUND)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                      block_bytes: int = 4 << 20) -> DataFrame:
    """``doc_id, n_words, matches(item_id, start, length)`` for every document.

    A match is a run of words that a document shares with a benchmark item, at least ``window`` words long,
    or the whole of a shorter item. Words are runs of letters and digits, lower-cased in ASCII. ``documents``
    has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; null texts have no words, and
    items without an id match under a null id. The benchmark is taken in blocks of about ``block_bytes``
    of text, so that what reaches the executors at once stays bounded whatever its size.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    first, *others = (_scan(texts, items.where(part == block).collect(), window) for block in range(blocks))
    for other in others:
        hits = other.where("size(matches) > 0").groupBy("doc_id").agg(F.first("matches").alias("more"))
        first = first.join(hits, "doc_id", "left").select(
            "doc_id", "n_words", F.concat("matches", F.coalesce("more", F.array().cast(f"array<{_MATCH}>"))).alias("matches"))
    return first


def words_hit(matches: str = "matches") -> Column:
    """Number of a document's words that lie in at least one match."""
    return F.aggregate(
        F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["length"]).alias("end")))),
        F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("end")),
        lambda acc, m: F.struct(
            (acc["hit"] + F.greatest(m["end"] - F.greatest(m["start"], acc["end"]), F.lit(0).cast("long"))).alias("hit"),
            F.greatest(m["end"], acc["end"]).alias("end")),
        lambda acc: acc["hit"])


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents without any benchmark match, all columns unchanged; those without an id stay."""
    hit = benchmark_matches(documents, benchmark, window).where("size(matches) > 0").select("doc_id").distinct()
    return documents.join(hit, "doc_id", "left_anti")

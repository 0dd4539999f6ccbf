"""Removal of word passages that already occurred earlier in the corpus.

The corpus is a de Bruijn graph whose edges are its token k-mers. Runs of neighbouring edges under one
key compact into single paths, which a shuffle brings together: a path with one continuation repeats as
a whole, and where paths branch the words at the source coordinates settle how far the repeat reaches
(:mod:`shopbeat.llm.repeats`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopbeat.llm import textarrays as ta
from shopbeat.llm.repeats import Windows, repeated_spans, span_arrays

_RESULT = "doc_id long, text string, n_words long, n_removed long"


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, rows = ta.word_bounds(data, bounds, ~ta.WHITE)
    return ta.word_symbols(data, starts, ends), rows


def later_occurrences(width: int):
    """Marks the windows whose words also start at an earlier place within their group."""

    def compare(keys, docs, starts, windows, symbols) -> np.ndarray:
        lengths = windows + width - 1
        first = np.cumsum(lengths) - lengths
        at = ta.ranges(first, windows)
        same = ta.mixed(ta.SpanHashes(symbols).spans(at, at + width) ^ np.repeat(keys, windows).view(np.uint64))
        doc, start = np.repeat(docs, windows), ta.ranges(starts, windows)
        order = np.lexsort((start, doc, same))
        same, doc, start = same[order], doc[order], start[order]
        new = np.append(True, same[1:] != same[:-1])
        head = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = np.zeros(len(order), bool)
        later[order] = (doc != doc[head]) | (start != start[head])
        return later

    return compare


def remove_repeated_passages(documents: DataFrame, width: int = 20, gram: int = 8) -> DataFrame:
    """Each document without the words of any ``width``-word window that also starts earlier.

    ``documents`` has ``doc_id`` and ``text``; words are runs without ASCII white space. Earlier means a
    smaller id, or an earlier word of the same document, and is judged on the input. Returns
    ``doc_id, text`` (kept words joined by one space), ``n_words`` and ``n_removed``; a null text reads
    as empty, a document of fewer than ``width`` words stays whole, and further columns are ignored.
    Rows that repeat an id and text get the same result each. Needs a checkpoint folder.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in ta.text_slices(batch.column(1)):
                count = len(bounds) - 1
                begins, ends, rows = ta.word_bounds(data, bounds, ~ta.WHITE)
                row, start, windows = span_arrays(batch.column(2), first, count)
                gone = ta.covered(rows[row] + start, windows + width - 1, len(begins))
                removed = np.diff(np.append(0, np.cumsum(gone))[rows])
                begins, ends = begins[~gone], ends[~gone]
                sizes = ends - begins + 1
                joined = np.append(data, np.uint8(32))[ta.ranges(begins, sizes)]
                joined[np.cumsum(sizes) - 1] = 32
                kept = rows - np.append(0, np.cumsum(gone))[rows]
                edges = np.append(0, np.cumsum(sizes))[kept]
                body = joined.tobytes()
                texts = [body[a : max(a, b - 1)].decode() for a, b in zip(edges[:-1], edges[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, count), pa.array(texts, pa.string()),
                     pa.array(np.diff(rows)), pa.array(removed)],
                    ["doc_id", "text", "n_words", "n_removed"])

    spans = repeated_spans(texts, Windows(_words, np.uint64, width, gram, keep_first=True), later_occurrences(width))
    return spans.mapInArrow(run, _RESULT)

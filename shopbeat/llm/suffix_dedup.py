"""Removal of byte strings that occur more than once in the corpus.

Repeats are found by interval expansion on a sparse Burrows-Wheeler transform. Its rows are the
suffixes that start at anchors (grams that every repeated string must contain, see
:mod:`shopbeat.llm.repeats`), sorted by the text that follows; the transform's column is the byte before
each. From the anchor gram, intervals of equal strings grow breadth first by one preceding byte a
level. An interval left with one row is dropped, and a string that reaches the least length is a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopbeat.llm import textarrays as ta
from shopbeat.llm.repeats import Windows, repeated_spans, span_arrays

_RESULT = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"


def _bytes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return data, bounds


def _sorted_suffixes(text: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes by their first ``width`` bytes, and what each shares with the one before."""
    padded = np.append(text, np.zeros(width + 8, np.uint8))
    heads = padded[at[:, None] + np.arange(-(-width // 8) * 8)]
    order = np.lexsort(heads.view(">u8").T[::-1])
    heads = heads[order]
    differ = heads[1:, :width] != heads[:-1, :width]
    return order, np.append(0, np.where(differ.any(1), differ.argmax(1), width))


def repeated_strings(width: int, gram: int):
    """Marks the windows whose bytes occur at least twice within their group."""

    def compare(keys, docs, starts, windows, text) -> np.ndarray:
        lengths = windows + width - 1
        first = np.cumsum(lengths) - lengths
        before = np.cumsum(windows) - windows
        context = np.repeat(np.arange(len(keys)), lengths)
        grams = ta.SpanHashes(text).windows(gram).view(np.int64)
        at = np.flatnonzero((grams == keys[context[: len(grams)]]) & (context[: len(grams)] == context[gram - 1 :]))
        row = context[at]
        # a window belongs to its first anchor: these are the fewest and the most bytes before each anchor
        previous = np.append(-1, at[:-1])
        least = np.maximum(at - (first + windows - 1)[row], 0)
        most = np.minimum(at - np.maximum(previous + 1, first[row]), width - gram)
        used = least <= most
        at, row, least, most = at[used], row[used], least[used], most[used]
        order, shared = _sorted_suffixes(text, at, width)
        at, row, least, most = at[order], row[order], least[order], most[order]

        repeated = np.zeros(int(windows.sum()), bool)
        alive = np.arange(len(at))
        interval = np.unique(keys[row], return_inverse=True)[1]
        for extension in range(width - gram + 1):
            if extension:
                going = most[alive] >= extension
                alive, interval = alive[going], interval[going]
                grown = interval * 256 + text[at[alive] - extension]
                _, interval, sizes = np.unique(grown, return_inverse=True, return_counts=True)
                several = sizes[interval] > 1
                alive, interval = alive[several], interval[several]
            if not len(alive):
                break
            long_enough = np.cumsum(shared < width - extension)  # numbers the suffixes equal that far
            here = least[alive] <= extension
            whole = interval[here] * (len(at) + 1) + long_enough[alive[here]]
            _, number, sizes = np.unique(whole, return_inverse=True, return_counts=True)
            found = alive[here][sizes[number] > 1]
            repeated[before[row[found]] + at[found] - extension - first[row[found]]] = True
        return repeated

    return compare


def remove_repeated_strings(documents: DataFrame, width: int = 200, gram: int = 64) -> DataFrame:
    """Each document's UTF-8 bytes without any ``width``-byte string that also starts anywhere else.

    ``documents`` has ``doc_id`` and ``text``. Every occurrence goes, overlapping ones and those within
    one document too, judged on the input; no string spans two documents. Returns ``doc_id``, ``kept``
    (bytes, since a cut may split a character), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal
    removed runs). A null text reads as empty, a text under ``width`` bytes stays whole, a repeated row
    counts as another occurrence, and further columns are ignored. Needs a checkpoint folder.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in ta.text_slices(batch.column(1)):
                count = len(bounds) - 1
                row, start, windows = span_arrays(batch.column(2), first, count)
                gone = ta.covered(bounds[row] + start, windows + width - 1, len(data))
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                filled = bounds[:-1][np.diff(bounds) > 0]
                opens[filled] = gone[filled]
                removed, spans = (np.diff(np.append(0, np.cumsum(x))[bounds]) for x in (gone, opens))
                edges = np.append(0, np.cumsum(~gone))[bounds]
                body = data[~gone].tobytes()
                kept = [body[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, count), pa.array(kept, pa.binary()),
                     pa.array(np.diff(bounds)), pa.array(removed), pa.array(spans)],
                    ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    cut = Windows(_bytes, np.uint8, width, gram, keep_first=False)
    return repeated_spans(texts, cut, repeated_strings(width, gram)).mapInArrow(run, _RESULT)

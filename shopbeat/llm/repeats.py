"""Repeated windows of a corpus: which runs of ``width`` symbols also occur somewhere else.

Symbols are words or bytes. Every window is filed under the smallest hash among its grams (shorter
runs of ``gram`` symbols), so equal windows always meet under one key, while neighbouring windows
mostly share theirs: a document of n symbols becomes about ``2 n / (width - gram)`` contexts, each a
run of windows with one key. Most contexts are settled by comparing their whole content:

* a key seen with one content only is a path without branches; its later occurrences are repeats;
* a key seen with several contents branches, and the windows of one context of each content are
  compared one by one from the source text.

Only contexts of the second kind go back to the texts. Ids should be unique; rows that repeat an id and
text count as the same place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopbeat.llm import textarrays as ta
from shopbeat.workspace import checkpoint_root

#: (bytes, row bounds) of a slice -> its symbols and the row bounds among them.
Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
#: (keys, docs, starts, windows per context, contents) of whole groups -> mask over all their windows.
Compare = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]

_CONTEXTS = "key long, content long, doc_id long, start long, windows long, known boolean"
_SOURCES = "key long, doc_id long, start long, windows long, symbols binary"
_SPANS = "doc_id long, start long, windows long"


@dataclass(frozen=True)
class Windows:
    """How texts are cut: the symbols and their type, the window and gram widths, and which places count.

    With ``keep_first`` the earliest occurrence (smallest id, then smallest start) is no repeat.
    """

    symbols: Symbols
    kind: type
    width: int
    gram: int
    keep_first: bool


def context_runs(symbols: np.ndarray, rows: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, ...]:
    """Key, content hash, row, first window and number of windows of each context of a slice."""
    hashes = ta.SpanHashes(symbols)
    if hashes.size < width:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    grams = hashes.windows(gram)
    keys = ta.sliding_minimum(grams, width - gram + 1)
    last = rows[:-1] + np.maximum(np.diff(rows) - width + 1, 0)
    # a context ends where the key changes, and where its gram is left behind and an equal one takes over
    changes = np.flatnonzero((keys[1:] != keys[:-1]) | (keys[:-1] == grams[: len(keys) - 1])) + 1
    edges = np.unique(np.concatenate([changes, rows[:-1], last]))
    starts, ends = edges[:-1], edges[1:]
    row = np.searchsorted(rows, starts, "right") - 1
    inside = (row < len(last)) & (starts < last[np.minimum(row, len(last) - 1)])
    starts, ends, row = starts[inside], ends[inside], row[inside]
    content = hashes.spans(starts, ends - 1 + width)
    return keys[starts].view(np.int64), content.view(np.int64), row, starts - rows[row], ends - starts


def _combined(key, content, doc, start, windows, keep_first: bool) -> pa.RecordBatch:
    """One context for each content of a slice, and the merged spans of those already known as repeats.

    Copies inside a slice settle each other here, so that a text, line or pattern that fills much of the
    corpus sends one row a slice to the task of its key. Known spans get keys of their own.
    """
    order = np.lexsort((start, doc, content))
    key, content, doc, start, windows = (x[order] for x in (key, content, doc, start, windows))
    new = np.ones(len(order), bool)
    new[1:] = content[1:] != content[:-1]
    head = np.flatnonzero(new)[np.cumsum(new) - 1] if len(order) else order
    if keep_first:
        known = (doc != doc[head]) | (start != start[head])
        sent = ~known
    else:
        known = ~(new & np.append(new[1:], True)) if len(order) else new
        sent = new
    spare = np.flatnonzero(~sent)
    spare = spare[np.lexsort((start[spare], doc[spare]))]
    ends = start[spare] + windows[spare]
    opens = np.ones(len(spare), bool)
    opens[1:] = (doc[spare[1:]] != doc[spare[:-1]]) | (start[spare[1:]] != ends[:-1])
    lengths = np.diff(np.append(np.append(0, np.cumsum(windows[spare]))[:-1][opens], windows[spare].sum()))
    spare = spare[opens]
    own = ta.mixed(ta.mixed(doc[spare].view(np.uint64)) + start[spare].view(np.uint64)).view(np.int64)
    columns = ((key[sent], own), (content[sent], own), (doc[sent], doc[spare]), (start[sent], start[spare]),
               (windows[sent], lengths), (known[sent], np.ones(len(spare), bool)))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in columns],
                                      ["key", "content", "doc_id", "start", "windows", "known"])


def _contexts(texts: DataFrame, cut: Windows) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, bounds in ta.text_slices(batch.column(1)):
                key, content, row, start, windows = context_runs(*cut.symbols(data, bounds), cut.width, cut.gram)
                yield _combined(key, content, ids[first + row], start, windows, cut.keep_first)

    return texts.mapInArrow(run, _CONTEXTS)


def _settled(contexts: DataFrame, keep_first: bool) -> DataFrame:
    """Contexts that repeat another one, and one context of each content whose key branches."""
    alike = Window.partitionBy("key", "content").orderBy("doc_id", "start")
    if keep_first:
        again = (F.first("doc_id").over(alike) != F.col("doc_id")) | (F.first("start").over(alike) != F.col("start"))
        source = ~F.col("again")
    else:
        again = F.lead("start").over(alike).isNotNull() | F.lag("start").over(alike).isNotNull()
        source = F.col("nth") == 1
    under_key = Window.partitionBy("key")
    return (
        contexts.withColumns({"again": F.col("known") | again, "nth": F.row_number().over(alike)})
        .withColumn("branching", F.min("content").over(under_key) != F.max("content").over(under_key))
        .withColumn("source", source & F.col("branching"))
        .where("again or source")
        .select("key", "doc_id", "start", "windows", "again", "source")
    )


def _with_spans(texts: DataFrame, spans: DataFrame, *columns: str) -> DataFrame:
    """Every text with the list of its spans (null for none)."""
    lists = spans.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("spans"))
    return texts.join(lists, "doc_id", "left").select("doc_id", "text", "spans")


def span_arrays(column: pa.Array, first: int, count: int) -> tuple[np.ndarray, ...]:
    """Row and fields of all spans of some rows of a list column."""
    column = column.slice(first, count)
    lengths = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False).astype(float)).astype(np.int64)
    values = column.flatten()
    return np.repeat(np.arange(count), lengths), *(values.field(i).to_numpy() for i in range(values.type.num_fields))


def _sources(texts: DataFrame, wanted: DataFrame, cut: Windows, single: bool) -> DataFrame:
    """The symbols of the wanted contexts; ``single`` gives each window as a context of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, bounds in ta.text_slices(batch.column(1)):
                row, key, start, windows = span_arrays(batch.column(2), first, len(bounds) - 1)
                if not len(row):
                    continue
                symbols, rows = cut.symbols(data, bounds)
                at = rows[row] + start
                if single:
                    each = ta.ranges(at, windows)
                    row = np.repeat(row, windows)
                    hashes = ta.SpanHashes(symbols).spans(each, each + cut.width).view(np.int64)
                    yield _combined(hashes, hashes, ids[first + row], each - rows[row], np.ones_like(each),
                                    cut.keep_first)
                    continue
                lengths = windows + cut.width - 1
                taken = np.ascontiguousarray(symbols[ta.ranges(at, lengths)])
                offsets = np.append(0, np.cumsum(lengths)) * taken.itemsize
                content = pa.Array.from_buffers(pa.large_binary(), len(row), [
                    None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(taken)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(x) for x in (key, ids[first + row], start, windows)), content],
                    ["key", "doc_id", "start", "windows", "symbols"])

    asked = _with_spans(texts, wanted, "key", "start", "windows")
    return asked.mapInArrow(run, _CONTEXTS if single else _SOURCES)


def _compared(sources: DataFrame, compare: Compare, kind: type) -> DataFrame:
    """Spans of repeated windows among the contexts of each key; a key's contexts meet in one batch."""

    def found(table: pa.Table) -> pa.RecordBatch:
        keys, docs, starts, windows = (table.column(i).to_numpy() for i in range(4))
        symbols = np.frombuffer(b"".join(table.column(4).to_pylist()), kind)
        hits = np.flatnonzero(compare(keys, docs, starts, windows, symbols))
        row = np.repeat(np.arange(len(keys)), windows)[hits]
        within = ta.ranges(starts, windows)[hits]
        new = np.ones(len(hits), bool)
        new[1:] = (row[1:] != row[:-1]) | (within[1:] != within[:-1] + 1)
        heads = np.flatnonzero(new)
        return pa.RecordBatch.from_arrays(
            [pa.array(docs[row[heads]]), pa.array(within[heads]), pa.array(np.diff(np.append(heads, len(hits))))],
            ["doc_id", "start", "windows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column(0).to_numpy()
            if not len(keys):
                continue
            whole = int(np.searchsorted(keys, keys[-1]))  # rows before the last key, which may go on
            if whole or (held and held[-1].column(0)[-1].as_py() != keys[0]):
                yield found(pa.Table.from_batches([*held, batch.slice(0, whole)]))
                held = []
            held.append(batch.slice(whole))
        if held:
            yield found(pa.Table.from_batches(held))

    return sources.repartition("key").sortWithinPartitions("key").mapInArrow(run, _SPANS)


def repeated_spans(texts: DataFrame, cut: Windows, compare: Compare, crowd: int = 20_000) -> DataFrame:
    """Every text of ``texts(doc_id, text)`` with ``spans(start, windows)``: its repeated windows.

    Keys that branch into more than ``crowd`` contents are compared window by window across the
    cluster, so no task ever holds more than that many contexts of one key.
    """
    checkpoint_root(texts.sparkSession)
    settled = _settled(_contexts(texts, cut), cut.keep_first).checkpoint()
    wanted = settled.where("source")
    crowded = wanted.groupBy("key").count().where(F.col("count") > crowd).select("key").checkpoint()
    spans = settled.where("again").select("doc_id", "start", "windows")
    if not crowded.isEmpty():
        alone = _sources(texts, wanted.join(crowded, "key", "left_semi"), cut, single=True)
        spans = spans.unionByName(_settled(alone, cut.keep_first).where("again").select("doc_id", "start", "windows"))
        wanted = wanted.join(crowded, "key", "left_anti")
    spans = spans.unionByName(_compared(_sources(texts, wanted, cut, single=False), compare, cut.kind))
    return _with_spans(texts, spans, "start", "windows")

"""Near-duplicate documents by weighted minhash signatures made with random darts.

A document is the multiset of its five-word shingles. Every occurrence of a shingle owns a region of
unit weight, into which hashed darts fall at random ranks; the lowest rank per coordinate is the
signature. A document throws only as many darts as its signature needs, whatever its length. Two
documents agree on a coordinate with the probability of their weighted Jaccard similarity.

Signatures link most near duplicates with few comparisons. A join on the rarest shingles of each document
then finds every similar pair that is still in two groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopbeat.llm import textarrays as ta
from shopbeat.llm.components import connected_groups
from shopbeat.workspace import freed_shuffles, run_folder

SHINGLE = 5
BANDS, DEPTH = 32, 6
_SLOT_BITS = 16  # bits of a shingle's hash that name the counter it falls to
_SKETCH = "doc_id long, content long, bands array<long>, shingles binary, size long, parity binary"


def shingle_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every occurrence of a shingle and its row; the n-th occurrence differs from the first.

    Words are runs of letters and digits, lower-cased in ASCII. A text of fewer words than a shingle has
    one shingle, of all its words.
    """
    data = ta.LOWER[data]
    starts, ends, rows = ta.word_bounds(data, bounds, ta.ALNUM)
    words = np.diff(rows)
    counts = np.where(words > 0, np.maximum(words - SHINGLE + 1, 1), 0)
    row = np.repeat(np.arange(len(words)), counts)
    first = ta.ranges(rows[:-1], counts)
    hashes = ta.SpanHashes(ta.word_symbols(data, starts, ends)).spans(first, np.minimum(first + SHINGLE, rows[1:][row]))
    order = np.argsort(ta.mixed(hashes + ta.mixed(row.astype(np.uint64))), kind="stable")
    hashes, row = hashes[order], row[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    nth = np.arange(len(order)) - np.flatnonzero(new)[np.cumsum(new) - 1] if len(order) else order
    return ta.mixed(hashes + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), row


def dart_signatures(elements: np.ndarray, row: np.ndarray, rows: int, size: int) -> np.ndarray:
    """``rows x size`` lowest dart ranks; a row without elements has infinite ranks only."""
    weight = np.bincount(row, minlength=rows)
    reach = size * (math.log(size) + 4) / np.maximum(weight, 1)
    lowest = np.full(rows * size, np.inf)
    rank, turn = np.zeros(len(elements)), 0
    while len(elements):
        turns = np.arange(turn, turn := turn + max(1, min(256, (1 << 16) // len(elements))), dtype=np.uint64)
        darts = ta.mixed(elements[:, None] + turns * np.uint64(0xD1B54A32D192ED03))
        steps = -np.log1p(-(darts >> np.uint64(11)).astype(np.float64) * 2.0**-53)
        steps[:, 0] += rank
        ranks = np.cumsum(steps, axis=1)
        flying = ranks < reach[row][:, None]
        places = row[:, None] * size + (ta.mixed(darts) % np.uint64(size)).astype(np.int64)
        np.minimum.at(lowest, places[flying], ranks[flying])
        going = flying[:, -1]
        elements, row, rank = elements[going], row[going], ranks[going, -1]
    return lowest.reshape(rows, size)


def _sketches(texts: DataFrame) -> DataFrame:
    salt = np.arange(1, BANDS * DEPTH + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in ta.text_slices(batch.column(1)):
                count = len(bounds) - 1
                elements, row = shingle_hashes(data, bounds)
                ranks = dart_signatures(elements, row, count, BANDS * DEPTH)
                parts = ta.mixed(ranks.view(np.uint64) + salt).reshape(count, BANDS, DEPTH)
                bands = ta.mixed(parts.sum(2, dtype=np.uint64)).view(np.int64).ravel()
                content = np.zeros(count, np.uint64)
                np.add.at(content, row, ta.mixed(elements))
                short = (elements >> np.uint64(32)).astype(np.uint32)
                short = short[np.lexsort((short, row))]
                edges = np.append(0, np.cumsum(np.bincount(row, minlength=count)))
                sets = [short[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
                parities = _parities(short, np.diff(edges))
                lists = pa.ListArray.from_arrays(np.arange(0, len(bands) + 1, BANDS, dtype=np.int32), pa.array(bands))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, count), pa.array(content.view(np.int64)), lists,
                     pa.array(sets, pa.binary()), pa.array(np.diff(edges)), pa.array(parities, pa.binary())],
                    ["doc_id", "content", "bands", "shingles", "size", "parity"])

    return texts.mapInArrow(run, _SKETCH)


def _parities(shingles: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """For each set one bit for each remainder of its shingles: whether an odd number has it.

    Sets have two to four bits a shingle, in powers of two, so that a larger one can be folded to a smaller.
    """
    widths = 8 << np.ceil(np.log2(np.maximum(sizes, 4) / 4)).astype(np.int64)  # in bits
    edges = np.append(0, np.cumsum(widths // 8))
    bit = np.repeat(edges[:-1] * 8, sizes) + shingles % np.repeat(widths, sizes)
    parity = np.zeros(edges[-1], np.uint8)
    np.bitwise_xor.at(parity, bit // 8, np.uint8(1) << (bit % 8).astype(np.uint8))
    return [parity[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]


def _folded(parity: bytes, width: int) -> int:
    """The parity of a set as a number, for remainders of ``width`` bytes."""
    number = int.from_bytes(parity, "little")
    half = len(parity) * 4
    while half >= width * 8:
        number, half = (number >> half) ^ (number & ((1 << half) - 1)), half // 2
    return number


def _possible(pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs that can be similar by their parities, which differ in no more bits than the sets in shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right, size in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)), strict=True):
                width = min(len(left), len(right))
                differ = (_folded(left, width) ^ _folded(right, width)).bit_count()
                keep.append(differ <= size * (1 - threshold) / (1 + threshold) + 1e-6)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(run, "a long, b long")


def _similar(pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose shingles have at least the threshold's weighted Jaccard similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                left, right = (np.frombuffer(x.as_buffer(), np.uint32) for x in (left, right))
                both = np.sort(np.concatenate([left, right]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(shared >= threshold * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(run, "a long, b long")


def _elements(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of a batch of ``(doc_id, shingles)``, and how many each row has."""
    rows = [np.frombuffer(x.as_buffer(), np.uint32) for x in batch.column(1)]
    return np.concatenate([np.zeros(0, np.uint32), *rows]), np.array([len(x) for x in rows], np.int64)


def _slots(elements: np.ndarray) -> np.ndarray:
    return elements >> np.uint32(32 - _SLOT_BITS)


def _shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of all documents fall to each counter; a common shingle makes its counter stand out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _SLOT_BITS, np.int64)
        for batch in batches:
            counts += np.bincount(_slots(_elements(batch)[0]), minlength=len(counts))
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(counts[slots])], ["slot", "shingles"])

    found = sets.mapInArrow(run, "slot int, shingles long").groupBy("slot").agg(F.sum("shingles").alias("shingles")).toArrow()
    counts = np.zeros(1 << _SLOT_BITS, np.int64)
    counts[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return counts


def _prefixes(sets: DataFrame, threshold: float) -> DataFrame:
    """``(element, doc_id, size, left)``: the rarest shingles of each document, and how many follow in its order.

    Two documents as similar as the threshold share one of these, whatever the order, if it is the same for all.
    """
    order_of = np.argsort(np.argsort(_shingle_counts(sets), kind="stable")).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            elements, sizes = _elements(batch)
            row = np.repeat(np.arange(len(sizes)), sizes)
            # stable, so shingles of one counter stay in order of their hashes
            order = np.argsort((row << _SLOT_BITS) + order_of[_slots(elements)], kind="stable")
            taken = sizes - np.ceil(threshold * sizes - 1e-6).astype(np.int64) + 1
            taken = np.minimum(taken, sizes)
            picked = ta.ranges(np.cumsum(sizes) - sizes, taken)
            row = row[picked]
            yield pa.RecordBatch.from_arrays(
                [pa.array(elements[order[picked]].view(np.int32)), batch.column(0).take(pa.array(row)),
                 pa.array(sizes[row].astype(np.int32)), pa.array((np.cumsum(sizes)[row] - picked).astype(np.int32))],
                ["element", "doc_id", "size", "left"])

    return sets.mapInArrow(run, "element int, doc_id long, size int, left int")


def _pairs_between(groups: DataFrame, prefixes: DataFrame, threshold: float) -> DataFrame:
    """``(a, b)``: pairs of documents in different groups that can be similar; no similar pair is left out."""
    keys = prefixes.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "group", F.coalesce("group", "doc_id"))
    holders = Window.partitionBy("element")
    keys = keys.withColumns({"least": F.min("group").over(holders), "most": F.max("group").over(holders)}).where("least < most")
    a, b = keys.alias("a"), keys.alias("b")
    # at the first shingle that two documents share, all others they share are still to come in both
    enough = F.least("a.left", "b.left") >= F.lit(threshold / (1 + threshold)) * (F.col("a.size") + F.col("b.size")) - 1e-6
    pairs = a.join(b, (F.col("a.element") == F.col("b.element")) & (F.col("a.group") < F.col("b.group")) & enough)
    return pairs.select(F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b")).distinct()


def near_duplicate_groups(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``(doc_id, group)`` for every document; near duplicates share a group, named by its smallest id.

    ``documents`` has ``doc_id`` and ``text``. Documents are linked when the weighted Jaccard similarity of
    their shingles reaches ``threshold``, and groups are closed under links. Equal texts are reduced to one
    before any pairing. In each band bucket a document is compared with the bucket's first member and with
    its neighbours in an order of the bucket's own, which joins large groups with few pairs. Every other pair
    that can reach the threshold is then compared if its documents are still in different groups. Documents
    without words stay alone, and rows that repeat an id get one row each.
    """
    with freed_shuffles(documents.sparkSession):
        return _groups(documents, threshold)


def _groups(documents: DataFrame, threshold: float) -> DataFrame:
    spark = documents.sparkSession
    folder = run_folder(spark, "minhash")
    # placed and sorted by id once, so that no later join on ids moves the shingles again
    sketches = _sketches(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id").sortWithinPartitions("doc_id").checkpoint()

    filled = sketches.where("length(shingles) > 0")
    filled.groupBy("content").agg(F.min("doc_id").alias("first")).write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    copies = filled.select("doc_id", "content").join(first, "content").select("doc_id", "first")
    single = filled.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")

    keys = single.select("doc_id", F.explode("bands").alias("key"))
    bucket = Window.partitionBy("key")
    near = keys.withColumns({
        "head": F.min("doc_id").over(bucket),
        "before": F.lag("doc_id").over(bucket.orderBy(F.xxhash64("doc_id", "key"), "doc_id")),
    }).select("doc_id", F.explode(F.array("head", "before")).alias("other"))
    pairs = near.where("doc_id != other").select(
        F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()
    sets = single.select("doc_id", "shingles")
    brief = single.select("doc_id", "parity", "size")

    def similar(pairs: DataFrame, name: str) -> DataFrame:
        both = pairs.join(brief.toDF("a", "left", "m"), "a").join(brief.toDF("b", "right", "n"), "b")
        # stored first, so that only the texts that are in a pair are sent around
        _possible(both.select("a", "b", "left", "right", F.col("m") + F.col("n")), threshold).write.parquet(f"{folder}/{name}")
        pairs = spark.read.parquet(f"{folder}/{name}")
        paired = sets.join(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), "doc_id", "left_semi")
        both = pairs.join(paired.toDF("a", "left"), "a").join(paired.toDF("b", "right"), "b")
        return _similar(both.select("a", "b", "left", "right"), threshold)

    groups = connected_groups(similar(pairs, "pairs")).checkpoint()
    holders = F.count("*").over(Window.partitionBy("element"))
    _prefixes(sets, threshold).withColumn("holders", holders).where("holders > 1").drop("holders").write.parquet(
        f"{folder}/prefixes")
    rest = similar(_pairs_between(groups, spark.read.parquet(f"{folder}/prefixes"), threshold), "rest")
    # groups that a pair still links are merged as wholes
    for end in ("a", "b"):
        rest = rest.join(groups.toDF(end, "group"), end, "left").withColumn(end, F.coalesce("group", end)).drop("group")
    merged = connected_groups(rest).toDF("group", "merged")
    return (
        sketches.select("doc_id")
        .join(copies.distinct(), "doc_id", "left")
        .withColumn("first", F.coalesce("first", "doc_id"))
        .join(groups.withColumnRenamed("id", "first"), "first", "left")
        .withColumn("group", F.coalesce("group", "first"))
        .join(merged, "group", "left")
        .select("doc_id", F.coalesce("merged", "group").alias("group"))
    )


def keep_one_per_group(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents that name their near-duplicate group, all columns unchanged; those without an id stay."""
    groups = near_duplicate_groups(documents, threshold).where("doc_id = group or doc_id is null")
    kept = groups.select(F.col("doc_id").alias("kept")).distinct()
    return documents.join(kept, documents["doc_id"].eqNullSafe(kept["kept"]), "left_semi")

"""Shards of nearly equal size in which all copies of a text stay together.

Groups of equal texts are the atoms. Their order is that of a hash of the text, so a shard is a contiguous
run of hashes and a document finds its shard from its own text, with no join. The cuts come from a binary
search for the smallest capacity that lets every shard hold a run of whole groups; each try walks the groups
greedily. The walk needs no list of all groups: it works on a histogram over the leading bits of the hash
and splits further only those bins in which a better cut could still lie.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopbeat.workspace import checkpoint_root

#: Bits of the hash in the first histogram, and the most bins that one further split brings to the driver.
FIRST_BITS, MOST_BINS = 12, 1 << 15
#: Rows of a shard that are numbered in one task, on average.
SLOT_ROWS = 250_000


@dataclass(frozen=True)
class Shards:
    """Where the shards begin: ``alone`` are hashes of groups with a shard each, ``starts`` cut the rest."""

    alone: tuple[int, ...]
    starts: tuple[int, ...]
    capacity: int

    def of(self, text: str | Column = "text") -> Column:
        """The shard of a document."""
        key = _key(text)
        shard = F.lit(len(self.alone))
        for start in self.starts:
            shard = shard + (key >= start).cast("int")
        for nth, group in enumerate(self.alone):
            shard = F.when(key == group, nth).otherwise(shard)
        return shard.cast("int")


def text_size(text: str | Column = "text") -> Column:
    """UTF-8 bytes of a text and one for its end; a null text is empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _key(text: str | Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity with which ``shards`` runs of consecutive ``sizes`` hold them all."""
    ends = np.cumsum(sizes)
    total = int(ends[-1])

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = int(ends[np.searchsorted(ends, at + capacity, "right") - 1])
            if at == total:
                return True
        return False

    low, high = max(int(sizes.max()), -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def even_cuts(sizes: np.ndarray, shards: int, capacity: int) -> list[int]:
    """Indexes where shards 1, 2, ... begin: each cut as near to an even share as ``capacity`` allows."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    total, least = int(ends[-1]), [int(ends[-1])]
    for _ in range(shards - 1):  # the earliest place from which the later shards can hold the rest
        least.append(int(ends[np.searchsorted(ends, least[-1] - capacity)]))
    at, cuts = 0, []
    for left in range(shards, 1, -1):
        low = np.searchsorted(ends, max(least[left - 1], at))
        high = np.searchsorted(ends, at + capacity, "right") - 1
        share = at + (total - at) / left
        near = min(max(np.searchsorted(ends, share), low), high)
        if near > low and share - ends[near - 1] < ends[near] - share:
            near -= 1
        cuts.append(int(near))
        at = int(ends[near])
    return cuts


def _histogram(groups: DataFrame, bits: int, within: tuple[int, list[int]] | None = None) -> np.ndarray:
    """``(bin, bytes, groups)`` over the ``bits`` leading bits of the key, in order of keys."""
    if within is not None:
        groups = groups.where(F.shiftright("key", 64 - within[0]).isin(within[1]))
    bins = groups.groupBy(F.shiftright("key", 64 - bits).alias("bin")).agg(
        F.sum("size").alias("size"), F.count("*").alias("groups"))
    rows = [tuple(row) for row in bins.collect()]
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 3)


def _search(groups: DataFrame, shards: int, largest: int) -> tuple[tuple[int, ...], int]:
    """Keys at which shards 1, 2, ... begin, and the capacity."""
    bits = FIRST_BITS
    found = _histogram(groups, bits)
    starts, sizes, members = found[:, 0] << (64 - bits), found[:, 1], found[:, 2]
    width = np.full(len(starts), bits)
    while len(starts):
        total = int(sizes.sum())
        capacity = smallest_capacity(sizes, shards)
        # with one byte less, shard j could only end between these bounds
        spare = shards * (capacity - 1) - total
        if spare < 0 or capacity == largest:
            break
        ends = np.cumsum(sizes)
        low = np.array([total - (shards - j) * (capacity - 1) for j in range(1, shards)])
        first = np.searchsorted(ends, low, "right")
        last = np.searchsorted(ends - sizes, low + spare, "left")
        open_ = np.zeros(len(starts), dtype=bool)
        for a, b in zip(first, last):
            open_[a:b] = True
        open_ &= (members > 1) & (width == bits)
        finer = min(64, bits + int(np.log2(MOST_BINS / max(1, open_.sum()))))
        if not open_.any() or finer == bits:
            break
        found = _histogram(groups, finer, (bits, (starts[open_] >> (64 - bits)).tolist()))
        starts = np.concatenate([starts[~open_], found[:, 0] << (64 - finer)])
        sizes = np.concatenate([sizes[~open_], found[:, 1]])
        members = np.concatenate([members[~open_], found[:, 2]])
        width = np.concatenate([width[~open_], np.full(len(found), finer)])
        order = np.argsort(starts)
        starts, sizes, members, width, bits = starts[order], sizes[order], members[order], width[order], finer
    if not len(starts):
        return (), 0
    cuts = even_cuts(sizes, shards, capacity)
    return tuple(int(starts[c]) if c < len(starts) else 2**63 - 1 for c in cuts), capacity


def plan_shards(documents: DataFrame, shards: int = 8, text: str = "text") -> Shards:
    """Cuts that spread ``documents`` over ``shards`` shards of nearly equal bytes.

    A group of copies larger than an even share of what is left gets a shard of its own; the other shards
    share the rest. Their capacity is the smallest possible unless groups near a shard's size leave more open
    bins than ``MOST_BINS``; it is then above the smallest by less than one bin.
    """
    checkpoint_root(documents.sparkSession)
    groups = documents.groupBy(_key(text).alias("key")).agg(F.sum(text_size(text)).alias("size")).checkpoint()
    left = groups.agg(F.sum("size")).first()[0] or 0
    alone, largest = [], 0
    for row in groups.orderBy(F.desc("size"), "key").limit(shards).collect():
        largest = row["size"]
        if len(alone) == shards - 1 or row["size"] * (shards - len(alone)) <= left:
            break
        alone.append(row["key"])
        left -= row["size"]
    rest = groups.where(~F.col("key").isin(alone)) if alone else groups
    starts, capacity = _search(rest, shards - len(alone), largest)
    return Shards(tuple(alone), starts, capacity)


def shard_documents(documents: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with their ``shard`` and their ``slot`` in it, numbered from 0 without gaps.

    Equal texts share a shard; a null text counts as an empty one. Slots follow a hash of ``key``, so copies
    and neighbours are spread over the shard, and a rerun gives the same slots. Rows equal in key and text
    take their slots in any order. Columns named ``shard`` or ``slot`` are replaced; an empty table stays
    empty.
    """
    plan = plan_shards(documents, shards, text)
    placed = documents.drop("slot").withColumn("shard", plan.of(text))
    total = documents.count()
    mixed = F.xxhash64(F.col(key), F.lit("slot"))
    part = F.pmod(mixed, F.lit(max(1, -(-total // (shards * SLOT_ROWS)))))
    counts = placed.groupBy(F.col("shard").alias("in_shard"), part.alias("in_part")).count()
    before = Window.partitionBy("in_shard").orderBy("in_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        F.struct("in_shard", "in_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("rows")).alias("_at"))
    within = Window.partitionBy("shard", part).orderBy(mixed, key, _key(text))
    numbered = placed.withColumn("slot", F.row_number().over(within).cast("long") - 1)
    joined = numbered.join(counts, (F.col("shard") == F.col("_at.in_shard")) & (part == F.col("_at.in_part")))
    return joined.withColumn("slot", F.col("slot") + F.col("_at.rows")).select(
        *(c for c in documents.columns if c not in ("shard", "slot")), "shard", "slot")

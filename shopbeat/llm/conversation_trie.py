"""Prefix tree of conversations, grown as z-fast tries in batches and merged by Spark.

A node is a sequence of first turns that at least one conversation starts with; its id is a 128-bit hash of
them. Every task gathers conversations into a batch and grows a compacted trie of it, in which an edge stands
for a run of nodes without branches. Edges are filed under their node at the two-fattest depth, so a binary
search over depths finds the edge at which a conversation leaves the trie. The grown edges are expanded to
nodes again, and Spark adds up the nodes of all batches.

Tasks see hashes and sizes of turns, never texts. A long conversation comes in slices of ``SLICE`` consecutive
turn numbers, which start where the slice before ended and may lie in different tasks.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopbeat.workspace import checkpoint_root

SLICE = 1_000
#: Turns that one batch of a task holds before its trie is expanded.
BATCH_TURNS = 500_000
ROOT = bytes(16)
_NODES = "node binary, parent binary, depth long, conv long, members long, size long, total long"


def fattest(low: int, high: int) -> int:
    """The number in ``(low, high]`` that the largest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class _Edge:
    """Nodes ``low + 1`` to ``low + len(nodes)`` of a path, and what the paths that end at the last one bring."""

    __slots__ = ("above", "conv", "ends", "low", "nodes", "parent", "sizes", "tail")

    def __init__(self, low, nodes, sizes, above, parent, conv):
        self.low, self.nodes, self.sizes = low, nodes, sizes
        self.above, self.parent, self.conv = above, parent, conv
        self.ends = self.tail = 0

    @property
    def high(self) -> int:
        return self.low + len(self.nodes)


class Trie:
    """A compacted trie of paths that all start behind depth ``low``.

    Paths are added in ascending order of their conversation, so a node belongs to the first that made it.
    """

    def __init__(self, low: int):
        self.low, self.edges = low, []
        self.handles: dict[bytes, _Edge] = {}
        self.tops: dict[bytes, _Edge] = {}

    def _file(self, edge: _Edge) -> None:
        self.tops[edge.nodes[0]] = edge
        self.handles[edge.nodes[fattest(edge.low, edge.high) - edge.low - 1]] = edge

    def _exit(self, path: list[bytes]) -> tuple[_Edge | None, int]:
        """The last edge that the path follows, and the depth at which path and trie part."""
        low, high, last = self.low, self.low + len(path), None
        end = high
        while low < high:
            middle = fattest(low, high)
            edge = self.handles.get(path[middle - self.low - 1])
            if edge is None:
                high = middle - 1
            elif edge.high <= end and edge.nodes[-1] == path[edge.high - self.low - 1]:
                low, last = edge.high, edge
            else:
                break
        edge = self.tops.get(path[low - self.low]) if low < end else None
        if edge is None:
            return last, low
        # ids cover all turns before them, so equal ids end where path and edge part
        rest = path[low - self.low:]
        common = bisect_left(range(min(len(rest), len(edge.nodes))), True, key=lambda i: rest[i] != edge.nodes[i])
        return edge, low + common

    def add(self, path: list[bytes], sizes: list[int], above: bytes | None, conv: int, ends: int, tail: int) -> None:
        """Adds a path; ``ends`` and ``tail`` count for it at its last node and all above."""
        edge, at = self._exit(path)
        if edge is not None and at < edge.high:
            # the lower part keeps its edge, since the edges below point to it
            cut = at - edge.low
            upper = _Edge(edge.low, edge.nodes[:cut], edge.sizes[:cut], edge.above, edge.parent, edge.conv)
            edge.low, edge.above, edge.parent = at, upper.nodes[-1], upper
            edge.nodes, edge.sizes = edge.nodes[cut:], edge.sizes[cut:]
            self.edges.append(upper)
            self._file(upper)
            self._file(edge)
            edge = upper
        done = at - self.low
        if done < len(path):
            edge = _Edge(at, path[done:], sizes[done:], path[done - 1] if done else above, edge, conv)
            self.edges.append(edge)
            self._file(edge)
        edge.ends += ends
        edge.tail += tail

    def expanded(self, shared: bool) -> Iterator[tuple]:
        """Every node with the sums over the paths through it.

        ``total`` adds up the sizes below and at the node: once for each path with ``shared``, else once.
        """
        for edge in sorted(self.edges, key=lambda e: -e.high):
            sizes = [size * edge.ends for size in edge.sizes] if shared else edge.sizes
            totals = list(accumulate(reversed(sizes), initial=edge.tail))[:0:-1]
            if edge.parent is not None:
                edge.parent.ends += edge.ends
                edge.parent.tail += totals[0]
            above = edge.above
            for nth, (node, size, total) in enumerate(zip(edge.nodes, edge.sizes, totals)):
                yield node, above, edge.low + nth, edge.conv, edge.ends, size, total
                above = node


def _paths(batch: pa.RecordBatch) -> Iterator[tuple]:
    """(conv, start, path, sizes, node above, ends, tail, first owned depth) of each row.

    Depths are counted from 1 for the root, which heads the first slice of every conversation.
    """
    conv, start, a, b, tail, ends, owned = (batch.column(i).to_pylist() for i in range(7))
    steps = batch.column(7)
    lengths = np.asarray(steps.value_lengths())
    fields = [np.asarray(x) for x in steps.flatten().flatten()]
    at = 0
    for i, n in enumerate(lengths.tolist()):
        ids = np.empty((n + 1, 2), dtype=np.int64)
        ids[0] = a[i], b[i]
        ids[1:, 0], ids[1:, 1] = fields[0][at:at + n], fields[1][at:at + n]
        ids = np.bitwise_xor.accumulate(ids, axis=0).astype(">i8").tobytes()
        path = [ids[x:x + 16] for x in range(0, len(ids), 16)]
        sizes = fields[2][at:at + n].tolist()
        at += n
        if start[i]:
            yield conv[i], start[i] + 1, path[1:], sizes, path[0], ends[i], tail[i], owned[i]
        else:
            yield conv[i], 0, path, [0, *sizes], None, ends[i], tail[i], owned[i]


def _grown(shared: bool) -> Callable:
    """Grows the tries of a task's paths, a batch at a time, and expands them to nodes."""
    def expand(batch: list[tuple]) -> Iterator[pa.RecordBatch]:
        tries: dict[int, Trie] = {}
        for conv, low, path, sizes, above, ends, tail, owned in sorted(batch, key=lambda row: row[:2]):
            if not shared:  # sizes count for the first conversation of a node alone
                sizes = [size if low + nth >= owned else 0 for nth, size in enumerate(sizes)]
            tries.setdefault(low, Trie(low)).add(path, sizes, above, conv, ends, tail)
        for trie in tries.values():
            rows = list(trie.expanded(shared))
            for at in range(0, len(rows), 50_000):
                columns = zip(*rows[at:at + 50_000])
                types = pa.binary(), pa.binary(), *[pa.int64()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)],
                    ["node", "parent", "depth", "conv", "members", "size", "total"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns = [], 0
        for batch in batches:
            for row in _paths(batch):
                held.append(row)
                turns += len(row[2])
                if turns >= BATCH_TURNS:
                    yield from expand(held)
                    held, turns = [], 0
        yield from expand(held)

    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's conversation ids, from rows sorted by node and id, read as a stream."""
    node, digest = None, None
    for batch in batches:
        nodes, convs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        done, at = [], 0
        while at < len(nodes):
            end = at + 1
            while end < len(nodes) and nodes[end] == nodes[at]:
                end += 1
            ids = ",".join(map(str, convs[at:end])).encode()
            if nodes[at] == node:
                digest.update(b"," + ids)
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = nodes[at], hashlib.sha256(ids)
            at = end
        yield _digest_rows(done)
    if node is not None:
        yield _digest_rows([(node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    nodes, digests = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())],
                                      ["node", "ends"])


def _node(a: str, b: str) -> Column:
    """A node's id from its two hashes, as the tries write it."""
    return F.unhex(F.concat(F.lpad(F.hex(a), 16, "0"), F.lpad(F.hex(b), 16, "0")))


def _folded(field: str) -> Column:
    """What the turns of a slice add to one of the hashes of a node's id."""
    return F.aggregate("steps", F.lit(0).cast("long"), lambda id_, step: id_.bitwiseXOR(step[field]))


def _slices(turns: DataFrame, key: str, order: str) -> DataFrame:
    """One row for each slice: where it starts, and for each turn its share of the node ids and its bytes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    part = F.coalesce(F.floor(F.col(order) / SLICE), F.lit(-(2**62)))
    found = turns.where(F.col(key).isNotNull()).groupBy(F.col(key).cast("long").alias("conv"), part.alias("part")).agg(
        F.sort_array(F.collect_list(F.struct(
            F.col(order).alias("turn"), F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(1)).alias("b"),
            F.octet_length(text).cast("long").alias("size")))).alias("turns")).checkpoint()
    before = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("conv").orderBy("part").rowsBetween(1, Window.unboundedFollowing)

    starts = found.select("conv", "part", F.size("turns").cast("long").alias("n")).select(
        "conv", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    placed = found.join(starts, ["conv", "part"]).select(
        "conv", "part", "start", F.transform("turns", lambda turn, i: F.struct(
            F.xxhash64(turn["a"], F.col("start") + i).alias("a"), F.xxhash64(turn["b"], F.col("start") + i).alias("b"),
            turn["size"].alias("size"))).alias("steps")).checkpoint()

    size = F.aggregate("steps", F.lit(0).cast("long"), lambda size, step: size + step["size"])
    sums = placed.select("conv", "part", *(_folded(x).alias(x) for x in "ab"), size.alias("size"))
    sums = sums.select(
        "conv", "part", *(F.coalesce(F.bit_xor(x).over(before), F.lit(0)).alias(x) for x in "ab"),
        F.coalesce(F.sum("size").over(after), F.lit(0)).alias("tail"))
    return placed.join(sums, ["conv", "part"]).select("conv", "start", "a", "b", "tail", "steps")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id",
                      order: str = "turn") -> DataFrame:
    """One row for each distinct sequence of first turns (role and text) in ``turns``, the empty one included.

    ``conv`` is the smallest id of its members, the conversations that start with it, and ``depth`` its number
    of turns: together they name the node. ``parent_conv`` is its parent's ``conv``. ``n_convs`` counts members,
    ``n_children`` the nodes one turn longer, ``n_leaves`` the nodes without children in its subtree (itself
    included). ``saved`` adds up over the subtree the bytes of each node's last text that a store of the tree
    saves against storing each member's own copy. ``ends`` is the SHA-256 of the ids, ascending and joined by
    commas, of the conversations that end here.

    Turns are ordered by ``order``, null first; equal ones by a hash. A null role or text is an empty one.
    ``conversations`` may name further ids, which count as conversations without turns. Null ids are left out,
    other columns ignored; without any conversation the result is empty. Ids of conversations that end at one
    node are digested in one task, as a stream.
    """
    checkpoint_root(turns.sparkSession)
    slices = _slices(turns, key, order)
    if conversations is not None:
        ids = conversations.select(F.col(key).cast("long").alias("conv")).where("conv IS NOT NULL").distinct()
        bare = ids.join(slices.select("conv"), "conv", "left_anti")
        slices = slices.unionByName(bare.select(
            "conv", *(F.lit(0).cast("long").alias(x) for x in ("start", "a", "b", "tail")),
            F.array().cast(slices.schema["steps"].dataType).alias("steps")))
    slices = slices.checkpoint()

    def nodes(rows: DataFrame, shared: bool, ends: Column, tail: Column, owned: Column) -> DataFrame:
        return rows.select("conv", "start", "a", "b", tail.alias("tail"), ends.alias("ends"), owned.alias("owned"),
                           "steps").mapInArrow(_grown(shared), _NODES)

    one = F.lit(1).cast("long")
    found = nodes(slices, True, one, F.col("tail"), one).groupBy("node").agg(
        F.min("conv").alias("conv"), F.first("parent").alias("parent"), F.first("depth").alias("depth"),
        F.sum("members").alias("members"), F.first("size").alias("size"), F.sum("total").alias("total")).checkpoint()

    # a conversation owns the nodes that it is the smallest member of: the lower end of its path
    branches = found.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children"))
    owners = found.join(branches, "node", "left").groupBy("conv").agg(
        F.min("depth").alias("owned"), F.sum("size").alias("bytes"),
        F.max_by(F.coalesce("children", F.lit(0)), "depth").alias("below"))
    once = nodes(slices.join(owners, "conv"), False, (F.col("below") == 0).cast("long"),
                 F.least("tail", "bytes"), F.col("owned"))

    last = slices.groupBy("conv").agg(*(F.bit_xor(_folded(x)).alias(x) for x in "ab"))
    ends = last.select(_node("a", "b").alias("node"), "conv").repartition("node").sortWithinPartitions("node", "conv")

    facts = (
        found.drop("size")
        .unionByName(branches, allowMissingColumns=True)
        .unionByName(once.select("node", F.col("members").alias("leaves"), F.col("total").alias("single")),
                     allowMissingColumns=True)
        .unionByName(ends.mapInArrow(_digests, "node binary, ends string"), allowMissingColumns=True)
    )
    joined = facts.groupBy("node").agg(
        *(F.max(x).alias(x) for x in ("conv", "parent", "depth", "members", "total", "ends")),
        *(F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in ("children", "leaves", "single")))
    parents = found.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv"))
    return joined.join(parents, "parent", "left").select(
        "conv", "depth", "parent_conv", F.col("members").alias("n_convs"), F.col("children").alias("n_children"),
        F.col("leaves").alias("n_leaves"), (F.col("total") - F.col("single")).alias("saved"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends"))

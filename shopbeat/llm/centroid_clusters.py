"""Exact k-means over integer vectors, rescanning only vectors whose cluster may have changed.

Vectors are packed into blocks, one row for each Arrow batch, and never leave their block. A block keeps a
heap for every cluster. A vector's entry is the gap between its distance to the second-nearest centroid and
to its own, plus the drift that its cluster had gathered when the entry was made. When centroids move, a
cluster's drift grows by its own move and the largest move of the others; only vectors whose entry is no
longer above the drift can have a nearer centroid. They are popped and compared with all centroids again.
A round sends one row of sums for each cluster and component to the driver, and no vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopbeat.workspace import run_folder

#: Largest size of an integer component: beyond it a squared distance might not fit a long.
LARGEST = 2**27
_BLOCK = "ids binary, points binary, labels binary, gaps binary, heap binary, sums array<long>"
_POINT = "id long, point binary"


def _points(batch: pa.RecordBatch, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and integer components of the usable vectors of a batch of (id, vector)."""
    ids, vectors = batch.column(0), batch.column(1)
    usable = np.asarray(vectors.value_lengths().fill_null(-1)) == width
    usable &= np.asarray(ids.is_valid())
    values = vectors.filter(pa.array(usable)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = values.reshape(-1, width)
    with np.errstate(invalid="ignore", over="ignore"):
        scaled = np.floor(values * scale)
        fine = (np.abs(scaled) <= LARGEST).all(axis=1)
    kept = np.asarray(ids.filter(pa.array(usable)).cast(pa.int64()), dtype=np.int64)
    return kept[fine], scaled[fine].astype(np.int64)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of every point to every centroid, in whole numbers."""
    return np.stack([((points - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def _nearest(points: np.ndarray, centroids: np.ndarray, drift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid (of equals the first) and its heap entry."""
    squared = _distances(points, centroids)
    labels = squared.argmin(axis=1)
    own = np.sqrt(np.take_along_axis(squared, labels[:, None], axis=1)[:, 0].astype(float))
    if len(centroids) == 1:
        return labels, np.full(len(points), np.inf)
    second = np.sqrt(np.partition(squared, 1, axis=1)[:, 1].astype(float))
    # a little less than the gap, so rounding never hides an expired vector
    return labels, second - own - 1e-9 * (1 + second + own + drift[labels]) + drift[labels]


def _sums(points: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    """Per cluster the number of points, then the sum of each component."""
    sums = np.zeros((k, points.shape[1] + 1), dtype=np.int64)
    np.add.at(sums[:, 0], labels, 1)
    for c in np.unique(labels):
        sums[c, 1:] = points[labels == c].sum(axis=0)
    return sums


def _packed(ids, points, labels, gaps, heap, sums) -> pa.RecordBatch:
    small = np.int8 if not points.size or np.abs(points).max() < 128 else np.int32
    arrays = ids, points.astype(small), labels.astype(np.int32), gaps, heap.astype(np.int32)
    columns = [pa.array([a.tobytes()], pa.binary()) for a in arrays]
    return pa.RecordBatch.from_arrays([*columns, pa.array([sums.ravel().tolist()], pa.list_(pa.int64()))],
                                      ["ids", "points", "labels", "gaps", "heap", "sums"])


def _unpacked(batch: pa.RecordBatch, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    for ids, points, labels, gaps, heap in zip(*(batch.column(i).to_pylist() for i in range(5))):
        ids = np.frombuffer(ids, np.int64)
        small = np.int8 if len(points) == len(ids) * width else np.int32
        points = np.frombuffer(points, small).astype(np.int64).reshape(-1, width)
        yield ids, points, np.frombuffer(labels, np.int32), np.frombuffer(gaps), np.frombuffer(heap, np.int32)


def _first_assignment(centroids: np.ndarray, width: int, scale: int) -> Callable:
    """Packs vectors into blocks and compares each with every centroid."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, points = _points(batch, width, scale)
            if len(ids):
                labels, gaps = _nearest(points, centroids, np.zeros(len(centroids)))
                # sorted entries are a heap; those of one cluster lie together
                yield _packed(ids, points, labels, gaps, np.lexsort((gaps, labels)),
                              _sums(points, labels, len(centroids)))

    return run


def _expired(labels: np.ndarray, gaps: np.ndarray, heap: np.ndarray, drift: np.ndarray) -> tuple[list, np.ndarray]:
    """Each cluster's heap without its expired entries, and the vectors popped."""
    heaps, popped = [], []
    bounds = np.searchsorted(labels[heap], np.arange(len(drift) + 1))
    for c in range(len(drift)):
        members = heap[bounds[c]:bounds[c + 1]]
        entries = list(zip(gaps[members].tolist(), members.tolist()))
        while entries and entries[0][0] <= drift[c]:
            popped.append(heapq.heappop(entries)[1])
        heaps.append(entries)
    return heaps, np.array(popped, dtype=np.int64)


def _next_assignment(centroids: np.ndarray, drift: np.ndarray) -> Callable:
    """Moves the vectors whose gap has expired; ``sums`` are the changes of the clusters' sums."""
    k, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, points, labels, gaps, heap in _unpacked(batch, width):
                heaps, popped = _expired(labels, gaps, heap, drift)
                before, labels, gaps = labels[popped], labels.copy(), gaps.copy()
                labels[popped], gaps[popped] = _nearest(points[popped], centroids, drift)
                for i, label, gap in zip(popped.tolist(), labels[popped].tolist(), gaps[popped].tolist()):
                    heapq.heappush(heaps[label], (gap, i))
                heap = np.array([i for entries in heaps for _, i in entries], dtype=np.int32)
                moved = before != labels[popped]
                changed = points[popped[moved]]
                sums = _sums(changed, labels[popped[moved]], k) - _sums(changed, before[moved], k)
                yield _packed(ids, points, labels, gaps, heap, sums)

    return run


def _members(centroids: np.ndarray) -> Callable:
    """One row for each vector: id, cluster and squared distance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, points, labels, _, _ in _unpacked(batch, centroids.shape[1]):
                squared = ((points - centroids[labels]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(labels), pa.array(squared)], ["id", "cluster", "distance"])

    return run


def _as_points(width: int, scale: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, points = _points(batch, width, scale)
            rows = [row.tobytes() for row in points.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(rows, pa.binary())], ["id", "point"])

    return run


def _drawn(vectors: DataFrame, k: int, width: int, scale: int, seed: str) -> np.ndarray:
    """The ``k`` vectors with the smallest digests of seed and id, in order of digests."""
    drawn = vectors.mapInArrow(_as_points(width, scale), _POINT).orderBy(
        F.sha2(F.concat_ws(":", F.lit(seed), "id"), 256), "point").limit(k).collect()
    return np.array([np.frombuffer(row["point"], np.int32) for row in drawn], dtype=np.int64).reshape(-1, width)


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, width: int = 64, scale: int = 64,
                    key: str = "vec_id", vector: str = "embedding",
                    seed: str = "1") -> tuple[DataFrame, np.ndarray]:
    """``(key, cluster, distance)`` of every usable vector, and the centroids as integers.

    Components x become ``floor(scale * x)``; distances are squared. Starting from ``k`` vectors drawn by a
    digest of ``seed`` and their id, each round assigns every vector to its nearest centroid (of equals the
    lower number) and replaces each centroid that has vectors by their exact mean, rounded down. The result
    is the assignment to the final centroids, the same as by comparing every vector with every centroid.

    Left out are vectors without an id, null ones, those of another length than ``width``, those with a null
    or non-finite component, and those with an integer component beyond ``LARGEST``. Rows that repeat an id
    count as vectors of their own. Fewer than ``k`` usable vectors give fewer clusters, none an empty result.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "clusters")
    vectors = vectors.select(key, vector)
    centroids = _drawn(vectors, k, width, scale, seed)
    k = len(centroids)
    sums, drift = np.zeros((k, width + 1), dtype=object), np.zeros(k)
    step, blocks = _first_assignment(centroids, width, scale), vectors
    for nth in range(rounds + 1):
        blocks.mapInArrow(step, _BLOCK).write.parquet(f"{folder}/{nth}")
        blocks = spark.read.parquet(f"{folder}/{nth}")
        if nth == rounds or not k:
            break
        changes = blocks.select(F.posexplode("sums").alias("at", "change")).where("change != 0")
        for at, change in changes.groupBy("at").agg(F.sum("change")).collect():
            sums[divmod(at, width + 1)] += change
        moved = np.array([[total // row[0] for total in row[1:]] if row[0] else list(old)
                          for row, old in zip(sums, centroids)], dtype=np.int64)
        moves = np.sqrt(((moved - centroids) ** 2).sum(axis=1).astype(float)) * (1 + 1e-9)
        others = np.array([np.delete(moves, c).max(initial=0) for c in range(k)])
        centroids, drift = moved, drift + moves + others
        step = _next_assignment(centroids, drift)
    members = blocks.mapInArrow(_members(centroids), "id long, cluster int, distance long")
    return members.withColumnRenamed("id", key), centroids

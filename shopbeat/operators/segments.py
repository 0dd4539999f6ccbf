"""Segments of users with similar behaviour, by k-means from several starts at once.

Users with equal counts are one weighted point, so an iteration passes over the distinct combinations of counts
and not over the users. Every pass moves all starts together and brings one row for each start and segment to
the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import checkpoint_root
from .categories import CLICK, ORDER, PAY, action_kind

COUNTS = ["session_count", "click_count", "order_count", "pay_count"]
Centers = list[list[list[float]]]


def user_counts(actions: DataFrame) -> DataFrame:
    """Sessions, clicks, orders and payments of every acting user."""
    per_session = actions.select("user_id", "session_id", action_kind().alias("kind")).groupBy("user_id", "session_id").agg(
        *(F.count_if(F.col("kind") == kind).alias(name) for name, kind in zip(COUNTS[1:], (CLICK, ORDER, PAY))))
    return per_session.groupBy("user_id").agg(
        F.count("*").alias(COUNTS[0]), *(F.sum(name).alias(name) for name in COUNTS[1:]))


def _squared(point: list[Column], center: Column) -> Column:
    return sum(((x - center[i]) * (x - center[i]) for i, x in enumerate(point)), F.lit(0.0))


def _nearest(point: list[Column], centers: Column, k: int) -> Column:
    """Squared distance and number of the nearest of ``k`` centres."""
    return F.least(*(F.struct(_squared(point, centers[s]).alias("d"), F.lit(s).alias("s")) for s in range(k))) \
        if k > 1 else F.struct(_squared(point, centers[0]).alias("d"), F.lit(0).alias("s"))


def _with_centers(points: DataFrame, **centers: Centers) -> DataFrame:
    """Every point once for each start, with the start's centres: a few rows that are sent to all tasks."""
    rows = [(start, *found) for start, found in enumerate(zip(*centers.values()))]
    schema = ", ".join(["start int", *(f"{name} array<array<double>>" for name in centers)])
    return points.crossJoin(F.broadcast(points.sparkSession.createDataFrame(rows, schema)))


def _spread_starts(points: DataFrame, point: list[Column], k: int, starts: int) -> Centers:
    """``k`` first centres for each start, drawn one by one in proportion to users and squared distance.

    The draw takes the smallest of ``-ln(u) / weight`` with ``u`` from a hash of the point, so it does not depend
    on how the points are partitioned.
    """
    centers: Centers = [[] for _ in range(starts)]
    for nth in range(k):
        rows = _with_centers(points, centers=centers)
        near = _nearest(point, F.col("centers"), nth)["d"] if nth else F.lit(1.0)
        uniform = (F.pmod(F.xxhash64("start", F.lit(nth), *point), F.lit(1 << 40)) + 0.5) / float(1 << 40)
        drawn = rows.select("start", F.array(*point).alias("point"), (F.col("users") * near).alias("weight"),
                            uniform.alias("u")).where("weight > 0")
        for start, found in drawn.groupBy("start").agg(F.min_by("point", -F.ln("u") / F.col("weight"))).collect():
            centers[start].append(found)
    return centers


class _Run:
    """What one pass found for one start."""

    def __init__(self, k: int):
        self.cost, self.moved, self.far = 0.0, 0, []
        self.means: list[list[float] | None] = [None] * k

    def add(self, segment: int, cost: float, moved: int, far: list[float], mean: list[float]) -> None:
        self.cost, self.moved = self.cost + cost, self.moved + moved
        self.far.append(far)
        self.means[segment] = mean

    def next_centers(self, centers: list[list[float]]) -> list[list[float]]:
        """The segments' means; an empty segment starts again at a point far from its centre."""
        far = sorted(self.far, key=lambda point: -min(math.dist(point, center) for center in centers))
        return [mean or far.pop(0) for mean in self.means]


def segment_users(counts: DataFrame, columns: list[str], k: int = 5, starts: int = 12, race: int = 10,
                  rounds: int = 100, settled: float = 0.002) -> DataFrame:
    """``counts`` with each row's ``segment`` from 1 to ``k``, from the least to the most active.

    Rows are compared by ``ln(1 + count)`` of the columns. After ``race`` passes the start with the least squared
    distances goes on alone, until no more than the share ``settled`` of all rows would change its segment, or
    for ``rounds`` passes. Equal rows share a segment, and each segment has rows unless there are fewer than
    ``k`` different ones, which then get a segment each.
    """
    checkpoint_root(counts.sparkSession)
    point = [F.col(f"x{i}") for i in range(len(columns))]
    logs = [F.log1p(c).alias(f"x{i}") for i, c in enumerate(columns)]
    points = counts.groupBy(*columns).agg(F.count("*").alias("users")).select(*logs, "users").checkpoint()
    size = points.agg(F.count("*"), F.sum("users")).first()
    if not size[0]:
        return counts.withColumn("segment", F.lit(1))
    k = min(k, size[0])
    before = centers = _spread_starts(points, point, k, starts)
    old, new = _nearest(point, F.col("before"), k)["s"], _nearest(point, F.col("after"), k)
    users, moved = F.col("users"), F.when(F.col("old") != F.col("new.s"), F.col("users")).otherwise(0)
    sums = [F.sum(users * F.col("new.d")), F.sum(moved), F.max_by(F.array(*point), "new.d"),
            *(F.sum(users * x) / F.sum(users) for x in point)]
    kept = ["start", "users", *point, old.alias("old"), new.alias("new")]
    for nth in range(rounds + 1):
        rows = _with_centers(points, before=before, after=centers).select(*kept)
        found = rows.groupBy("start", "new.s").agg(*sums).collect()
        runs = [_Run(k) for _ in centers]
        for start, segment, cost, moved, far, *mean in found:
            runs[start].add(segment, cost, moved, far, mean)
        best = min(range(len(runs)), key=lambda start: (None in runs[start].means, runs[start].cost))
        if nth == rounds or nth and None not in runs[best].means and runs[best].moved <= settled * size[1]:
            break
        before, centers = centers, [run.next_centers(old_) for run, old_ in zip(runs, centers)]
        if nth == race:
            before, centers, best = [before[best]], [centers[best]], 0
    # numbered by activity; the labels are those whose means the last centres are
    order = sorted(range(k), key=lambda s: sum(centers[best][s]))
    number = F.lit([order.index(s) + 1 for s in range(k)])
    return counts.withColumn("segment", number[_nearest([F.log1p(c) for c in columns], F.lit(before[best]), k)["s"]])


def user_segments(actions: DataFrame, k: int = 5) -> DataFrame:
    """Every acting user with its counts and one of ``k`` segments of similar behaviour."""
    checkpoint_root(actions.sparkSession)
    return segment_users(user_counts(actions).checkpoint(), COUNTS, k)

"""Mixing of sources to target weights, dealt out to shards of one composition.

Every source is a stream of its documents in a fixed random order, repeated as often as its target
needs, and cut into blocks of words. A splitting tree over the shards divides the sources' block quotas:
each node draws its left half from a multivariate hypergeometric distribution, so every shard is an exact
random sample of the whole mix. Blocks are permuted within their source, so that shards take disjoint
random blocks, and the documents of a shard are shuffled where they lie.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_BITS = 12


def share_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """``total`` split by weight, where no share exceeds ``most`` times its size; the rest is shared again."""
    targets, open_ = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size > 0]
    while open_:
        unit = total / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i] if full else unit * weights[i])
        if not full:
            break
        total -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def shard_blocks(shard: int, shards: int, quotas: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks that one shard takes of every source, by descending the tree."""
    total, low, high = int(quotas.sum()), 0, shards
    first = np.zeros_like(quotas)
    while high - low > 1:
        middle = (low + high) // 2
        left_size = total * middle // shards - total * low // shards
        left = np.random.default_rng((seed, low, high)).multivariate_hypergeometric(quotas, left_size)
        if shard < middle:
            quotas, high = left, middle
        else:
            first, quotas, low = first + left, quotas - left, middle
    return first, quotas


def _permutation(blocks: int, rng: random.Random) -> tuple[int, int]:
    """Factor and shift of a permutation ``(factor * i + shift) % blocks``."""
    factor = rng.randrange(blocks // 3, blocks) | 1 if blocks > 3 else 1
    while math.gcd(factor, blocks) != 1:
        factor += 1
    return factor, rng.randrange(blocks)


def mix_plan(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), ratio: float = 1.5, repeats: int = 2,
             seed: int = 7, shard_words: int = 10_000_000, block_words: int = 100_000) -> DataFrame:
    """What the mix takes of each document: ``doc_id, size, source_size, target, taken, copies``.

    Sources in code point order (null last) weigh ``weights``, repeated as needed, and share ``ratio`` times
    all words; a source's target stops at ``repeats`` times its words. ``taken`` counts the words of all
    copies, and ``copies(shard, words)`` lists them. Texts are taken whole: the copy at the end of a source's
    target is taken if that ends nearer the target than leaving it, and texts of over a hundredth of the target
    come first in their source's order, so that a short one stands there. ``documents`` has ``doc_id``, ``source`` and ``text``; a null or
    empty text has size 0 and is never taken. The driver sees one row of totals for each source.
    """
    spark = documents.sparkSession
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    small = documents.select("doc_id", "source", words.alias("size"))
    totals = small.groupBy("source").agg(F.sum("size").alias("words")).orderBy(F.asc_nulls_last("source")).collect()
    words = [row["words"] for row in totals]
    targets = share_targets(words, [weights[i % len(weights)] for i in range(len(words))], ratio * sum(words), repeats)
    quotas = np.array([math.ceil(round(x) / block_words) for x in targets], np.int64)
    shards = max(1, round(sum(targets) / shard_words))
    rng = random.Random(seed)
    plan = [
        (i, row["source"], row["words"], target, round(target), max(int(quota), 1), *_permutation(max(int(quota), 1), rng))
        for i, (row, target, quota) in enumerate(zip(totals, targets, quotas, strict=True))
    ]
    plan = spark.createDataFrame(plan, "nth int, name string, source_size long, target double, budget long, "
                                       "blocks long, factor long, shift long")

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                first, count = shard_blocks(int(shard), shards, quotas, seed)
                yield pd.DataFrame({"nth": np.arange(len(quotas)), "shard": shard, "first": first, "count": count})

    dealt = spark.range(shards).mapInPandas(deal, "nth int, shard long, first long, count long").where("count > 0")
    dealt = dealt.select("nth", "shard", F.explode(F.expr("sequence(first, first + count - 1)")).alias("block"))

    # running word counts: within buckets of the random order, then over the totals of the buckets
    placed = small.join(plan, F.col("source").eqNullSafe(F.col("name"))).withColumns(
        {"order": F.xxhash64("doc_id", F.lit(seed)),
         "bucket": F.when(100 * F.col("size") > F.col("target"), F.lit(-(1 << _BUCKETS_BITS)).cast("long")).otherwise(
             F.shiftright(F.xxhash64("doc_id", F.lit(seed)), 64 - _BUCKETS_BITS))})
    before = Window.partitionBy("nth").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = placed.groupBy("nth", "bucket").agg(F.sum("size").alias("in_bucket")).select(
        "nth", "bucket", F.coalesce(F.sum("in_bucket").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("nth", "bucket").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        buckets, ["nth", "bucket"]).withColumn("start", F.col("start") + F.col("offset"))
    copies = []
    for copy in range(repeats):
        at = F.col("start") + copy * F.col("source_size")
        block = (F.col("factor") * F.floor(at / block_words) + F.col("shift")) % F.col("blocks")
        part = dealt.toDF("nth", f"shard{copy}", "block")
        placed = placed.withColumn("block", block).join(part, ["nth", "block"], "left").drop("block")
        taken = F.when(2 * (F.col("budget") - at) >= F.col("size"), F.col("size")).otherwise(0)
        copies.append(F.struct(F.col(f"shard{copy}").alias("shard"), taken.alias("words")))
    copies = F.filter(F.array(*copies), lambda x: x["words"] > 0)
    taken = F.aggregate(copies, F.lit(0).cast("long"), lambda total, x: total + x["words"])
    return placed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), copies.alias("copies"))


def mix_sources(documents: DataFrame, seed: int = 7, **options) -> DataFrame:
    """The mix itself: a row for every copy, with its ``shard``, in random order within the shard.

    Takes the options of :func:`mix_plan`. All columns stay, save that ``shard`` and ``copy`` are new. Needs
    unique ids: rows that share an id are each taken as often as all of them, and those without one never.
    """
    documents = documents.drop("shard", "copy")
    plan = mix_plan(documents, seed=seed, **options).select("doc_id", F.posexplode("copies").alias("copy", "taken"))
    plan = plan.select("doc_id", F.col("taken.shard").alias("shard"), "copy")
    return (
        documents.join(plan, "doc_id").select(*documents.columns, "shard", "copy")
        .repartition("shard").sortWithinPartitions("shard", F.xxhash64("doc_id", "copy", F.lit(seed)))
    )

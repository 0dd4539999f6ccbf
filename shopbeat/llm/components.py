"""Connected groups of linked ids, by contracting the graph a round at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopbeat.workspace import checkpoint_root


def connected_groups(links: DataFrame) -> DataFrame:
    """``(id, group)`` of every id in ``links(a, b)``; a group is named by its smallest id.

    Each round merges every id into the first of its neighbours, in order of ids or, every other round,
    in a random order that also shortens long chains. The links shrink by a constant factor a round and
    never leave the cluster. Links with a null end, or from an id to itself, are ignored.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select("a", "b").where("a != b").distinct().checkpoint()
    members = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("head", F.col("id"))
    turn = 0
    while not edges.isEmpty():
        order = F.xxhash64("b", F.lit(turn)) if turn % 2 else F.lit(0)
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = around.unionByName(around.select("a", F.col("a").alias("b")))
        heads = around.groupBy("a").agg(F.min(F.struct(order.alias("order"), "b")).alias("first"))
        heads = heads.select(F.col("a").alias("from"), F.col("first.b").alias("to")).checkpoint()
        edges = (
            edges.join(heads, F.col("a") == F.col("from")).select(F.col("to").alias("a"), "b")
            .join(heads, F.col("b") == F.col("from")).select("a", F.col("to").alias("b"))
            .where("a != b").distinct().checkpoint()
        )
        members = members.join(heads, F.col("head") == F.col("from"), "left").select(
            "id", F.coalesce("to", "head").alias("head"))
        turn += 1
    members = members.checkpoint()
    names = members.groupBy("head").agg(F.min("id").alias("group"))
    return members.join(names, "head").select("id", "group")

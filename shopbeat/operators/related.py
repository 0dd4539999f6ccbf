"""Products that the same sessions click: the base of a "customers also viewed" list.

Pairs are counted per session. A session that clicked very many products has its products dealt to parts, and
every two parts meet in a group of their own, so its pairs are made by many tasks and no group holds more than
two parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .filters import product_clicks
from .ranking import top_n

#: Products of one session that meet in one group; more are dealt to parts of about this size.
PART_PRODUCTS = 500
#: Groups of sessions that each product's clicks are dealt to when they meet the product's size; a power of two.
SESSION_GROUPS = 8


def session_products(actions: DataFrame) -> DataFrame:
    """Each session with every product it clicked, once."""
    clicks = product_clicks(actions).select("session_id", F.col("click_product_id").alias("product_id"))
    # few clicks repeat, so a task that reads a large file would only fill its memory by looking for repeats first
    return clicks.repartition("session_id", "product_id").distinct()


def shared_sessions(clicked: DataFrame, part_products: int = PART_PRODUCTS) -> DataFrame:
    """Every two products that a session clicked, smaller id first, with the sessions that clicked both.

    Columns: ``product_id``, ``other_id``, ``shared_sessions`` and ``both_sizes``, the sessions of the one product
    plus those of the other. Pairs far outnumber clicks, so each click brings its product's sessions into the pairs,
    and the pairs need no join. The clicks of a busy product are spread by session when they meet its size.
    """
    sizes = clicked.groupBy("product_id").agg(F.count("*").alias("sessions")).withColumn(
        "session_group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SESSION_GROUPS - 1).cast("long"))))
    # never null, unlike a remainder, so no null filter makes Spark read and shuffle the clicks a second time
    spread = clicked.withColumn("session_group", F.xxhash64("session_id").bitwiseAND(SESSION_GROUPS - 1))
    parts = F.ceil(F.count("*").over(Window.partitionBy("session_id")) / part_products)
    dealt = spread.join(sizes, ["product_id", "session_group"]).withColumn("parts", parts).select(
        "session_id", F.struct("product_id", "sessions").alias("product"),
        F.pmod(F.xxhash64("product_id"), "parts").alias("part"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    first, second = F.least("part", "other"), F.greatest("part", "other")
    groups = dealt.groupBy("session_id", first.alias("first"), second.alias("second")).agg(
        F.collect_list(F.when(F.col("part") == first, F.col("product"))).alias("left"),
        F.collect_list(F.when(F.col("part") == second, F.col("product"))).alias("right"))
    same = F.col("first") == F.col("second")
    pairs = groups.where(~same | (F.size("left") > 1)).select(same.alias("same"), F.explode("left").alias("a"), "right")
    pairs = pairs.select("same", "a", F.explode("right").alias("b")).where(
        ~F.col("same") | (F.col("a.product_id") < F.col("b.product_id")))
    return pairs.groupBy(
        F.least("a.product_id", "b.product_id").alias("product_id"),
        F.greatest("a.product_id", "b.product_id").alias("other_id"),
    ).agg(F.count("*").alias("shared_sessions"), F.max(F.col("a.sessions") + F.col("b.sessions")).alias("both_sizes"))


def related_products(actions: DataFrame, n: int = 10) -> DataFrame:
    """For every clicked product the ``n`` products most closely tied to it by shared sessions.

    ``similarity`` is the number of sessions that clicked both products, divided by those that clicked either;
    equal ones rank by id. Products that share no session with another give no row.
    """
    pairs = shared_sessions(session_products(actions))
    either = F.col("both_sizes") - F.col("shared_sessions")
    pairs = pairs.withColumn("similarity", F.col("shared_sessions") / either).drop("both_sizes")
    # a union, not an explode: each direction is sorted and cut in tasks of its own, which hold half the rows
    tied = pairs.withColumnRenamed("other_id", "related_product_id").unionByName(
        pairs.withColumnsRenamed({"product_id": "related_product_id", "other_id": "product_id"}))
    return top_n(tied, ["product_id"], [F.col("similarity").desc(), F.col("related_product_id").asc()], n)

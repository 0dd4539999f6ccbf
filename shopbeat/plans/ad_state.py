"""Stored ad counters and blacklist, merged with new increments in batch.

A counter table is a Parquet folder with one partition per applied
increment (``batch_id``) holding that increment's counts per day, user and
ad; the table's value for a key is the sum over its partitions. Applying an
increment replaces its own partition, so applying the same increment twice
changes nothing, and no applied count is ever rewritten.

The blacklist table likewise holds the users each increment added. Users are
only ever added, never removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ads import DEFAULT_THRESHOLD
from ..streaming.jobs import DAILY_COUNTS, MEMBERS
from ..streaming.sinks import compact, compact_members, read_batches_or_empty, write_batch

KEYS = ["date", "user_id", "ad_id"]


def stored_counters(spark: SparkSession, table: str) -> DataFrame:
    """The counter table's value: clicks per day, user and ad summed over increments."""
    parts = read_batches_or_empty(spark, table, DAILY_COUNTS)
    return parts.groupBy(*KEYS).agg(F.sum("click_count").cast("long").alias("click_count"))


def upsert_counters(increment: DataFrame, table: str, increment_id: int) -> DataFrame:
    """Merge an increment of daily counts into the counter table.

    Counts of existing keys add up, new keys are inserted. Returns the
    counter table after the merge.
    """
    write_batch(increment.select(*DAILY_COUNTS.fieldNames()), table, increment_id)
    return stored_counters(increment.sparkSession, table)


def stored_blacklist(spark: SparkSession, table: str) -> DataFrame:
    """Every user the blacklist table lists, each once."""
    return read_batches_or_empty(spark, table, MEMBERS).select("user_id").distinct()


def merge_blacklist(increment: DataFrame, counter_table: str, blacklist_table: str, increment_id: int,
                    threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Merge an increment into the counters and add users whose count now passes ``threshold``.

    Only keys the increment touched can newly pass, so only those totals are
    tested. Returns the whole blacklist after the merge.
    """
    spark = increment.sparkSession
    totals = upsert_counters(increment, counter_table, increment_id)
    touched = totals.join(increment.select(*KEYS).distinct(), KEYS, "left_semi")
    listed = (
        read_batches_or_empty(spark, blacklist_table, MEMBERS)
        .where(F.col("batch_id") != increment_id)
        .select("user_id")
    )
    fresh = (
        touched.where(F.col("click_count") > threshold)
        .select("user_id").distinct()
        .join(listed, "user_id", "left_anti")
    )
    write_batch(fresh, blacklist_table, increment_id)
    return stored_blacklist(spark, blacklist_table)


def compact_counters(spark: SparkSession, table: str, upto_increment: int) -> bool:
    """Snapshot the counter table's sums up to an applied increment (see ``sinks.compact``)."""
    return compact(
        spark, table, DAILY_COUNTS, upto_increment,
        lambda rows: rows.groupBy(*KEYS).agg(F.sum("click_count").cast("long").alias("click_count")),
    )


def compact_blacklist(spark: SparkSession, table: str, upto_increment: int) -> bool:
    """Snapshot the blacklist up to an applied increment."""
    return compact_members(spark, table, MEMBERS, upto_increment)

"""Streaming jobs over the ad-click topic.

Every job reads topic records (``line``, ``topic_part``, ``log_offset``,
``received_at``), keeps its offsets and state in a checkpoint folder, and
writes through an exactly-once sink: a file sink, whose log commits each
micro-batch once, or an idempotent ``foreachBatch`` table sink (see
:mod:`shopbeat.streaming.sinks`). A stopped job restarted on the same
checkpoint resumes after the last committed batch, so no record is lost or
counted twice.

Records delivered twice share a partition and offset; ``dedupe_records``
drops the copies. Without a horizon its state keeps one bit for every record
(see :mod:`shopbeat.streaming.copies`); with ``dedupe_horizon`` the state is
bounded by a watermark on ``received_at``, which is exact as long as a copy
arrives within the horizon of the original. Counters parse lines first and
carry only the fields they count by.

Counters have no watermark by default: a click counts under its own day
however late it arrives, and state grows with the number of keys. The
number of state partitions is fixed by ``spark.sql.shuffle.partitions`` when
a checkpoint is first created; size it for the target volume before the
first run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions import utc_date
from ..operators.ads import DEFAULT_THRESHOLD, ad_clicks, bad_ad_records, top_area_ads
from ..sources.tables import replace_partitions
from .copies import drop_copies
from .sinks import (
    compact_latest,
    compact_members,
    distinct_members,
    last_days,
    latest_values,
    read_batches_or_empty,
    renew_days,
    write_batch,
)

DEFAULT_TRIGGER = "5 seconds"

DAILY_COUNTS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("click_count", T.LongType()),
])
CITY_COUNTS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("area", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("click_count", T.LongType()),
])
AREA_COUNTS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("area", T.StringType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("click_count", T.LongType()),
])
AREA_RANKING = T.StructType(
    list(AREA_COUNTS.fields) + [T.StructField("rank", T.IntegerType())]
)
WINDOW_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("click_count", T.LongType()),
])
MEMBERS = T.StructType([T.StructField("user_id", T.LongType())])


@dataclass(frozen=True)
class Trigger:
    """How often a job runs a micro-batch; ``available_now`` drains the input and stops."""

    processing_time: str | None = DEFAULT_TRIGGER
    available_now: bool = False

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.processing_time)


DRAIN = Trigger(processing_time=None, available_now=True)


def dedupe_records(records: DataFrame, dedupe_horizon: str | None = None) -> DataFrame:
    """Drop topic records delivered twice (same ``topic_part`` and ``log_offset``)."""
    if dedupe_horizon is None:
        return drop_copies(records)
    keys = ["topic_part", "log_offset"]
    return records.withWatermark("received_at", dedupe_horizon).dropDuplicatesWithinWatermark(keys)


def stream_clicks(records: DataFrame, *columns: str, dedupe_horizon: str | None = None,
                  watermark: str | None = None) -> DataFrame:
    """Valid clicks of a record stream, one per topic record: their time, UTC day and the named ``columns``.

    With ``watermark`` one bound on click time holds for this step and for windows that follow: a record's key
    leaves state once its click time has passed, and a copy arriving after that is late and drops as well.
    ``dedupe_horizon`` bounds the keys by arrival time instead, where no watermark is set.
    """
    kept = ["topic_part", "log_offset", "event_time", *columns]
    clicks = ad_clicks(records).select(*kept, *(["received_at"] if dedupe_horizon and not watermark else []))
    if watermark is None:
        clicks = dedupe_records(clicks, dedupe_horizon)
    else:
        clicks = clicks.withWatermark("event_time", watermark).dropDuplicatesWithinWatermark(["topic_part", "log_offset"])
    return clicks.select(*kept, utc_date("event_time").alias("date"))


def _start(writer, trigger: Trigger, checkpoint: str) -> StreamingQuery:
    return trigger.apply(writer.option("checkpointLocation", checkpoint)).start()


def write_files(stream: DataFrame, path: str, checkpoint: str, trigger: Trigger = DRAIN,
                format: str = "parquet") -> StreamingQuery:
    """Archive a stream to files; the file sink's log commits each batch exactly once."""
    writer = stream.writeStream.format(format).outputMode("append").option("path", path)
    return _start(writer, trigger, checkpoint)


# --- counters published per micro-batch -------------------------------------------------


def daily_click_counts(clicks: DataFrame, windowed: bool = False) -> DataFrame:
    """Running clicks per UTC day, user and ad.

    By default every day's counters stay in state and a click counts under its
    own day however late it arrives. With ``windowed`` the day is a one-day
    event-time window: a day's state is dropped once the watermark of ``clicks``
    passes its end, and clicks arriving later than that are not counted.
    """
    if not windowed:
        return clicks.groupBy("date", "user_id", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))
    return (
        clicks.groupBy(F.window("event_time", "1 day"), "user_id", "ad_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
        .select(utc_date(F.col("window.start")).alias("date"), "user_id", "ad_id", "click_count")
    )


def city_click_counts(clicks: DataFrame) -> DataFrame:
    """Running clicks per UTC day, area, city and ad."""
    return clicks.groupBy("date", "area", "city", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def area_click_counts(clicks: DataFrame) -> DataFrame:
    """Running clicks per UTC day, area and ad."""
    return clicks.groupBy("date", "area", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def sliding_click_counts(clicks: DataFrame, size: str = "1 hour", slide: str = "10 minutes") -> DataFrame:
    """Clicks per ad in sliding windows; windows leave state once the watermark of ``clicks`` passes them."""
    return (
        clicks.groupBy(F.window("event_time", size, slide), "ad_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "ad_id", "click_count")
    )


def publish_counts(counts: DataFrame, counter_path: str, checkpoint: str,
                   trigger: Trigger = Trigger(), after_batch=None, by: tuple[str, ...] = ()) -> StreamingQuery:
    """Write each micro-batch's changed counters to the table at ``counter_path``.

    ``after_batch(batch, batch_id)`` runs after the counters are written,
    to maintain tables derived from them. ``by`` partitions the counter
    table above the batch id.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if after_batch is None:
            write_batch(batch, counter_path, batch_id, by)
            return
        # the batch feeds two writes: keep it so the micro-batch runs once
        batch.persist()
        try:
            write_batch(batch, counter_path, batch_id, by)
            after_batch(batch, batch_id)
        finally:
            batch.unpersist()

    writer = counts.writeStream.outputMode("update").foreachBatch(on_batch)
    return _start(writer, trigger, checkpoint)


def read_counters(spark: SparkSession, counter_path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The published counters, latest value per key."""
    return latest_values(spark, counter_path, schema, keys)


# --- the blacklist ------------------------------------------------------------------------


def blacklist_updater(blacklist_path: str, threshold: int = DEFAULT_THRESHOLD):
    """A per-batch step that adds users whose changed count passed ``threshold``.

    Users already listed by an earlier batch are not written again; the
    batch's own partition is excluded from that check, so a replayed batch
    rewrites the same users.
    """
    def add_new_members(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        listed = (
            read_batches_or_empty(spark, blacklist_path, MEMBERS)
            .where(F.col("batch_id") < batch_id)
            .select("user_id")
        )
        fresh = (
            batch.where(F.col("click_count") > threshold)
            .select("user_id").distinct()
            .join(listed, "user_id", "left_anti")
        )
        write_batch(fresh, blacklist_path, batch_id)

    return add_new_members


def run_blacklist(records: DataFrame, folder: str, threshold: int = DEFAULT_THRESHOLD,
                  trigger: Trigger = Trigger(), dedupe_horizon: str | None = None,
                  watermark: str | None = None) -> StreamingQuery:
    """The ad blacklist job: running daily counts per user and ad, and a lasting blacklist.

    ``folder`` holds ``counters`` (per-batch changed counts), ``blacklist``
    (users added per batch) and ``checkpoint``. Listed users keep being
    counted; the list never shrinks. ``watermark`` bounds the counter state
    (see :func:`daily_click_counts`) and that of the de-duplication, in place
    of ``dedupe_horizon``; the blacklist outlives evicted counters.
    """
    counts = daily_click_counts(
        stream_clicks(records, "user_id", "ad_id", dedupe_horizon=dedupe_horizon, watermark=watermark), windowed=watermark is not None)
    return publish_counts(
        counts, f"{folder}/counters", f"{folder}/checkpoint", trigger,
        after_batch=blacklist_updater(f"{folder}/blacklist", threshold),
    )


def compact_blacklist_job(spark: SparkSession, folder: str, upto_batch: int) -> None:
    """Snapshot the counters and the blacklist of :func:`run_blacklist` up to a committed batch.

    Later reads (and the job's own blacklist checks) then skip every batch
    partition the snapshot covers. Pass a batch the stream has committed.
    """
    compact_latest(spark, f"{folder}/counters", DAILY_COUNTS, ["date", "user_id", "ad_id"], upto_batch)
    compact_members(spark, f"{folder}/blacklist", MEMBERS, upto_batch)


def read_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """The users listed by :func:`run_blacklist`, each once."""
    return distinct_members(spark, f"{folder}/blacklist", MEMBERS)


def read_daily_counters(spark: SparkSession, folder: str) -> DataFrame:
    """The counters published by :func:`run_blacklist` or :func:`run_daily_clicks`."""
    return read_counters(spark, f"{folder}/counters", DAILY_COUNTS, ["date", "user_id", "ad_id"])


def run_daily_clicks(records: DataFrame, folder: str, trigger: Trigger = Trigger(),
                     dedupe_horizon: str | None = None) -> StreamingQuery:
    """Running clicks per day, user and ad, changed counts published every batch."""
    counts = daily_click_counts(stream_clicks(records, "user_id", "ad_id", dedupe_horizon=dedupe_horizon))
    return publish_counts(counts, f"{folder}/counters", f"{folder}/checkpoint", trigger)


def run_city_clicks(records: DataFrame, folder: str, trigger: Trigger = Trigger(),
                    dedupe_horizon: str | None = None) -> StreamingQuery:
    """Running clicks per day, area, city and ad."""
    counts = city_click_counts(stream_clicks(records, "area", "city", "ad_id", dedupe_horizon=dedupe_horizon))
    return publish_counts(counts, f"{folder}/counters", f"{folder}/checkpoint", trigger)


def read_city_counters(spark: SparkSession, folder: str) -> DataFrame:
    return read_counters(spark, f"{folder}/counters", CITY_COUNTS, ["date", "area", "city", "ad_id"])


# --- a published ranking --------------------------------------------------------------------


def run_area_top_ads(records: DataFrame, folder: str, n: int = 3, trigger: Trigger = Trigger(),
                     dedupe_horizon: str | None = None) -> StreamingQuery:
    """Running clicks per day, area and ad, with a published top-``n`` ranking per day and area.

    Each batch renews the published totals and the ranking of the days it touches, and reads no more than
    those days' last totals, however many batches went before.
    """
    counts = area_click_counts(stream_clicks(records, "area", "ad_id", dedupe_horizon=dedupe_horizon))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            totals = renew_days(batch, f"{folder}/totals", batch_id, AREA_COUNTS, ["date", "area", "ad_id"])
            # a day's ranking is a few rows per area: one file per day
            replace_partitions(top_area_ads(totals, n).repartition("date"), f"{folder}/ranking", "date")
        finally:
            batch.unpersist()

    return _start(counts.writeStream.outputMode("update").foreachBatch(on_batch), trigger, f"{folder}/checkpoint")


def read_area_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The clicks per day, area and ad published by :func:`run_area_top_ads`."""
    return last_days(spark, f"{folder}/totals", AREA_COUNTS)


def read_area_ranking(spark: SparkSession, folder: str) -> DataFrame:
    ranking = spark.read.schema(
        T.StructType([f for f in AREA_RANKING.fields if f.name != "date"] + [AREA_RANKING["date"]])
    ).parquet(f"{folder}/ranking")
    return ranking.select(*AREA_RANKING.fieldNames())


# --- sliding windows ------------------------------------------------------------------------


def run_sliding_clicks(records: DataFrame, folder: str, size: str = "1 hour", slide: str = "10 minutes",
                       watermark: str = "2 hours", trigger: Trigger = Trigger()) -> StreamingQuery:
    """Clicks per ad in sliding windows, with all state bounded by one watermark on click time."""
    counts = sliding_click_counts(stream_clicks(records, "ad_id", watermark=watermark), size, slide)
    return publish_counts(counts, f"{folder}/counters", f"{folder}/checkpoint", trigger)


def read_sliding_counters(spark: SparkSession, folder: str) -> DataFrame:
    return read_counters(spark, f"{folder}/counters", WINDOW_COUNTS, ["window_start", "ad_id"])


# --- record-level streams to files ----------------------------------------------------------


def run_archive(records: DataFrame, folder: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Archive the parsed valid clicks of every record (copies included) to Parquet files."""
    clicks = ad_clicks(records).select("topic_part", "log_offset", "event_time", "area", "city", "user_id", "ad_id")
    return write_files(clicks, f"{folder}/files", f"{folder}/checkpoint", trigger)


def run_quarantine(records: DataFrame, folder: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Divert unreadable records, with the reason, to a quarantine table."""
    return write_files(bad_ad_records(records), f"{folder}/files", f"{folder}/checkpoint", trigger)


def run_dedupe(records: DataFrame, folder: str, trigger: Trigger = Trigger(),
               dedupe_horizon: str | None = None) -> StreamingQuery:
    """Pass on each topic record once."""
    return write_files(dedupe_records(records, dedupe_horizon), f"{folder}/files", f"{folder}/checkpoint", trigger)


def run_raw_archive(records: DataFrame, folder: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Archive every record as read, copies included."""
    return write_files(records, f"{folder}/files", f"{folder}/checkpoint", trigger)


def run_clean_clicks(records: DataFrame, listed: DataFrame, folder: str, trigger: Trigger = Trigger(),
                     dedupe_horizon: str | None = None) -> StreamingQuery:
    """Pass on valid clicks (one per record) except those of ``listed`` users.

    ``listed`` is a static table, joined to every micro-batch; pass a stored
    table (not a computation over the log) so each batch reads it cheaply.
    """
    clicks = stream_clicks(records, "area", "city", "user_id", "ad_id", dedupe_horizon=dedupe_horizon).join(listed.select("user_id"), "user_id", "left_anti")
    out = clicks.select("topic_part", "log_offset", "event_time", "area", "city", "user_id", "ad_id")
    return write_files(out, f"{folder}/files", f"{folder}/checkpoint", trigger)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files written by a record-level stream job."""
    return spark.read.parquet(f"{folder}/files")

"""Batch jobs over the stored ad-click log.

The log is a topic dump: a record delivered twice shows up as two identical
rows with the same ``topic_part`` and ``log_offset``, while a click sent
again later has a new offset and counts again. ``ad_records`` parses the
lines and removes the delivery copies (a hash aggregate that de-duplicates
inside each task before the shuffle); every counter below starts from it.
"""

from __future__ import annotations

from pandas import Timedelta
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import bad_reason, share_tenths, utc_date, utc_date_of_millis, with_parsed_line, zone_date
from .ranking import top_n
from .reach import distinct_reach

DEFAULT_THRESHOLD = 100


def dedupe_ad_log(log: DataFrame) -> DataFrame:
    """One row per topic record (``topic_part``, ``log_offset``); bad lines stay."""
    return log.distinct()


def parse_ad_log(log: DataFrame) -> DataFrame:
    """Every log row with ``is_bad`` and its typed fields (null on bad rows)."""
    parsed = with_parsed_line(log.select("topic_part", "log_offset", "line"))
    return parsed.select("topic_part", "log_offset", "is_bad", "event_time", "area", "city", "user_id", "ad_id")


def ad_clicks(log: DataFrame) -> DataFrame:
    """Valid clicks of every log row (no de-duplication), with their UTC day.

    Columns: topic_part, log_offset, received_at, event_millis, event_time,
    date, area, city, user_id, ad_id.
    """
    parsed = with_parsed_line(log.select("topic_part", "log_offset", "received_at", "line"))
    return (
        parsed.where(~F.col("is_bad"))
        .drop("is_bad", "line")
        .withColumn("date", utc_date_of_millis("event_millis"))
    )


def ad_records(log: DataFrame, *columns: str) -> DataFrame:
    """Valid clicks, one per topic record, with the record's place and the named columns (or all).

    Copies of a record are identical, so lines are parsed and bad ones
    dropped before the de-duplication, and whole rows are compared by hash.
    Naming the columns keeps the others out of the shuffle.
    """
    clicks = ad_clicks(log)
    return (clicks.select("topic_part", "log_offset", *columns) if columns else clicks).distinct()


def bad_ad_records(log: DataFrame) -> DataFrame:
    """Log rows whose line cannot be parsed, with the ``reason``; repeats included."""
    return log.withColumn("reason", bad_reason("line")).where(F.col("reason").isNotNull())


def ad_event_dates(log: DataFrame, zone: str = "Asia/Shanghai") -> DataFrame:
    """Each valid record's click time, its UTC day and its day in ``zone``."""
    return ad_records(log, "event_time", "date").select(
        "topic_part", "log_offset", "event_time",
        F.col("date").alias("event_date"),
        zone_date("event_time", zone).alias("local_date"),
    )


def daily_user_ad_clicks(records: DataFrame) -> DataFrame:
    """Clicks per UTC day, user and ad."""
    return records.groupBy("date", "user_id", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def blacklist(counts: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Users with any daily per-ad count above ``threshold``, each once."""
    return counts.where(F.col("click_count") > threshold).select("user_id").distinct()


def ad_blacklist(log: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The blacklist of a stored log."""
    return blacklist(daily_user_ad_clicks(ad_records(log, "date", "user_id", "ad_id")), threshold)


def blacklist_user_profiles(listed: DataFrame, users: DataFrame) -> DataFrame:
    """Listed users with their account attributes (null when the account is unknown)."""
    attrs = users.select("user_id", "username", "age", "professional", "gender")
    return listed.select("user_id").join(attrs, "user_id", "left")


def daily_city_ad_clicks(records: DataFrame) -> DataFrame:
    """Clicks per UTC day, area, city and ad, as the lines name them."""
    return records.groupBy("date", "area", "city", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def area_ad_totals(city_counts: DataFrame) -> DataFrame:
    """Roll city counts up to day, area and ad."""
    return city_counts.groupBy("date", "area", "ad_id").agg(F.sum("click_count").cast("long").alias("click_count"))


def top_area_ads(area_counts: DataFrame, n: int = 3) -> DataFrame:
    """Per day and area, ``n`` ads by clicks descending, then ad id."""
    ranked = top_n(area_counts, ["date", "area"], [F.col("click_count").desc(), F.col("ad_id").asc()], n)
    return ranked.select("date", "area", "ad_id", "click_count", F.col("rank").cast("int").alias("rank"))


def area_top_ads(records: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most clicked ads per UTC day and area."""
    return top_area_ads(area_ad_totals(daily_city_ad_clicks(records)), n)


def ad_clicks_sliding(records: DataFrame, size: str = "1 hour", slide: str = "10 minutes") -> DataFrame:
    """Clicks per ad in windows of ``size`` starting every ``slide`` from the epoch.

    Where windows consist of whole slides, clicks are counted per slide first and the counts are added up, so
    clicks are not copied into every window that holds them.
    """
    step, length = (int(Timedelta(x) / Timedelta("1us")) for x in (slide, size))
    if length % step:
        windows = records.groupBy(F.window("event_time", size, slide), "ad_id").agg(F.count(F.lit(1)).alias("click_count"))
        return windows.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                              "ad_id", "click_count")
    micros = F.unix_micros("event_time")
    nth = F.expr(f"unix_micros(event_time) div {step}") - F.when(micros % step < 0, 1).otherwise(0)
    slides = records.groupBy("ad_id", nth.alias("nth")).agg(F.count(F.lit(1)).alias("clicks"))
    held = slides.select("ad_id", "clicks", F.explode(F.array(*(F.col("nth") - n for n in range(length // step)))).alias("nth"))
    windows = held.groupBy("ad_id", "nth").agg(F.sum("clicks").alias("click_count"))
    start = F.try_multiply("nth", F.lit(step))  # null for a window that begins before the first timestamp
    end = F.try_add(start, F.lit(length))
    return windows.select(F.timestamp_micros(start).alias("window_start"), F.timestamp_micros(end).alias("window_end"),
                          "ad_id", "click_count")


def clean_ad_clicks(counts: DataFrame, listed: DataFrame) -> DataFrame:
    """Clicks per UTC day and ad after removing every listed user's clicks.

    ``counts`` are the daily per-user, per-ad counts (the blacklist's own
    input), so the anti join runs on aggregated rows and the log is scanned
    once for both the blacklist and this report.
    """
    kept = counts.join(listed.select("user_id"), "user_id", "left_anti")
    return kept.groupBy("date", "ad_id").agg(F.sum("click_count").cast("long").alias("click_count"))


def ad_log_lateness(records: DataFrame) -> DataFrame:
    """Per UTC receiving day: records, records that arrived after their click day, and the largest lag."""
    # in seconds as doubles: a click time far from 1970 cannot overflow the difference
    lag = F.unix_micros("received_at") / F.lit(1_000_000.0) - F.col("event_millis") / F.lit(1_000.0)
    return (
        records.withColumn("received_date", utc_date("received_at"))
        .groupBy("received_date")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.count_if(F.col("date") < F.col("received_date")).alias("late_count"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def ad_daily_reach_exact(records: DataFrame) -> DataFrame:
    """Exact distinct users per UTC day and ad.

    The (day, ad, user) triples are de-duplicated (partially in every task
    before the shuffle) and then counted per day and ad.
    """
    triples = records.select("date", "ad_id", "user_id").distinct()
    return triples.groupBy("date", "ad_id").agg(F.count("user_id").alias("user_reach"))


def ad_daily_reach(records: DataFrame) -> DataFrame:
    """Approximate distinct users per UTC day and ad.

    One HyperLogLog sketch per day and ad, so every count is an estimate.
    """
    return distinct_reach(records.select("date", "ad_id", "user_id"), ["date", "ad_id"], "user_id",
                          "user_reach")


def area_hourly_ad_clicks(records: DataFrame) -> DataFrame:
    """Clicks per area and UTC hour of day (0 to 23) over the whole log, with the area's share.

    Shows when each area's ad traffic peaks; ``share_tenths`` is the hour's
    part of the area's clicks in tenths of a percent.
    """
    hour = (F.floor(F.col("event_millis") / F.lit(3_600_000)) % 24).cast("int")
    per_hour = records.groupBy("area", hour.alias("hour")).agg(F.count(F.lit(1)).alias("click_count"))
    totals = per_hour.groupBy("area").agg(F.sum("click_count").alias("_total"))
    return per_hour.join(totals, "area").select(
        "area", "hour", "click_count", share_tenths("click_count", "_total").alias("share_tenths")
    )

"""How users come back, how their visits go, and what their searches and ad clicks lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar_date, utc_date, wall_clock_utc
from .categories import CLICK, PAY, action_kind
from .keywords import normalized_keyword
from .quality import dedupe_actions

MILLIS_PER_DAY = 86_400_000


def user_retention(actions: DataFrame) -> DataFrame:
    """Per first day of a user and days since: users of that cohort, and those active on exactly that day."""
    days = actions.select("user_id", calendar_date("date").alias("day")).where("day is not null").distinct()
    since = days.withColumn("cohort_date", F.min("day").over(Window.partitionBy("user_id")))
    active = since.groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("days_since")).agg(
        F.count("*").alias("active_users"))
    cohort = F.max(F.when(F.col("days_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_date"))
    return active.withColumn("cohort_users", cohort).select(
        "cohort_date", "days_since", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("rate"))


def daily_session_report(actions: DataFrame) -> DataFrame:
    """Per day of a session's first action: sessions, one-action and paying ones, and their median length.

    Repeated rows are one action, and actions without a readable time are left out.
    """
    timed = dedupe_actions(actions).select("session_id", wall_clock_utc("action_time").alias("time"), action_kind().alias("kind"))
    sessions = timed.where("time is not null").groupBy("session_id").agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count("*").alias("actions"),
        F.count_if(F.col("kind") == PAY).alias("payments"))
    seconds = F.unix_seconds("last") - F.unix_seconds("first")
    return sessions.groupBy(utc_date("first").alias("date")).agg(
        F.count("*").alias("session_count"), F.count_if(F.col("actions") == 1).alias("bounce_count"),
        F.count_if(F.col("payments") > 0).alias("paid_sessions"), F.median(seconds).alias("median_seconds"))


def keyword_category_conversion(actions: DataFrame) -> DataFrame:
    """Per search keyword and category: searching sessions, and those that clicked the category later.

    A session converts when its last click on the category is later than its first search for the keyword, so
    one row per session and keyword, and per session and category, is enough for the join.
    """
    timed = actions.withColumn("time", F.unix_seconds(wall_clock_utc("action_time"))).where("time is not null")
    searches = timed.where("search_keyword is not null").select("session_id", normalized_keyword().alias("keyword"), "time")
    searches = searches.where("keyword != ''").groupBy("session_id", "keyword").agg(F.min("time").alias("searched"))
    clicks = timed.where(action_kind() == CLICK).where("session_id is not null").groupBy(
        F.col("session_id").alias("clicking"), F.col("click_category_id").alias("category_id")).agg(F.max("time").alias("clicked"))
    # Spark shares the shuffle of the searches with their count below only if both need the same rows and columns,
    # so the join is null-safe, which keeps searches without a session, and the count is one of "searched"
    joined = searches.join(clicks, F.col("session_id").eqNullSafe(F.col("clicking")))
    converted = joined.where("clicked > searched").groupBy("keyword", "category_id").agg(F.count("*").alias("clicked_sessions"))
    searched = searches.groupBy("keyword").agg(F.count("searched").alias("search_sessions"))
    return converted.join(searched, "keyword").select(
        "keyword", "category_id", "search_sessions", "clicked_sessions",
        (F.col("clicked_sessions") / F.col("search_sessions")).alias("rate"))


def ad_payment_attribution(records: DataFrame, actions: DataFrame) -> DataFrame:
    """Per ad: its clicks, and the payments whose user clicked it last within the 24 hours before.

    ``records`` are valid clicks, one per topic record. Clicks and payments meet by user and day, and a click
    also stands in the following day, so that one busy account spreads over its days. Of clicks in the same
    millisecond the lowest ad counts.
    """
    clicks = records.groupBy("user_id", F.col("event_millis").alias("millis")).agg(F.min("ad_id").alias("ad_id"))
    day = F.floor(F.col("millis") / MILLIS_PER_DAY)
    clicks = clicks.select("user_id", "millis", "ad_id", F.lit(0).cast("long").alias("payments"), F.explode(F.array(day, day + 1)).alias("day"))
    paid = actions.where(action_kind() == PAY).select("user_id", F.unix_millis(wall_clock_utc("action_time")).alias("millis"))
    paid = paid.where("millis is not null").groupBy("user_id", "millis").agg(F.count("*").alias("payments")).select(
        "user_id", "millis", F.lit(None).cast("long").alias("ad_id"), "payments", day.alias("day"))
    before = Window.partitionBy("user_id", "day").orderBy("millis", "payments").rowsBetween(Window.unboundedPreceding, 0)
    click = F.when(F.col("ad_id").isNotNull(), F.struct("millis", "ad_id"))
    credited = clicks.unionByName(paid).withColumn("click", F.last(click, ignorenulls=True).over(before)).where(
        (F.col("payments") > 0) & (F.col("millis") - F.col("click.millis") <= MILLIS_PER_DAY))
    credited = credited.groupBy(F.col("click.ad_id").alias("ad_id")).agg(F.sum("payments").alias("payment_count"))
    counts = records.groupBy("ad_id").agg(F.count("*").alias("click_count"))
    return counts.join(credited, "ad_id", "left").select(
        "ad_id", "click_count", F.coalesce("payment_count", F.lit(0).cast("long")).alias("payment_count"))

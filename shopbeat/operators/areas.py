"""Product clicks per area: counts, city shares, city remarks and top products.

Clicks are actions with ``click_product_id > 0`` in a city of ``city_info``
(the city table is small and fixed, so the planner broadcasts it). Counting
per (area, product, city) is the one aggregation over raw rows; totals,
shares, remarks and ranks are computed from those counts, whose size is
bounded by areas x products x cities rather than by traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar_date, remark, share_tenths
from .filters import product_clicks
from .ranking import top_n


def area_clicks(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Product clicks with the city's name and area; unknown cities drop."""
    clicks = product_clicks(actions).select("date", "city_id", F.col("click_product_id").alias("product_id"))
    return clicks.join(cities.select("city_id", "city_name", "area"), "city_id", "inner")


def area_city_clicks(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Clicks per area, product and city."""
    return (
        area_clicks(actions, cities)
        .groupBy("area", "product_id", "city_name")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def area_product_clicks(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Clicks per area and product, products missing from the catalogue included."""
    return (
        area_clicks(actions, cities)
        .groupBy("area", "product_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def shares(df: DataFrame, keys: list[str], label: str) -> DataFrame:
    """Per group of ``keys`` and ``label``: rows, the group's total and the share in tenths.

    The per-label counts are aggregated first, so the window that sums a
    group's total runs over one row per label, not over raw rows.
    """
    per_label = df.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("click_count"))
    total = F.sum("click_count").over(Window.partitionBy(*keys))
    return per_label.select(
        *keys, label, "click_count", total.alias("total_count"),
        share_tenths(F.col("click_count"), total).alias("share_tenths"),
    )


def city_shares(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Per area, product and city: clicks, the group's total and the share in tenths."""
    return shares(area_clicks(actions, cities), ["area", "product_id"], "city_name")


def share_remarks(per_city: DataFrame, keys: list[str], label: str = "city_name", top: int = 2,
                  other: str | None = "other", whole_percent: bool = False) -> DataFrame:
    """Per group of ``keys``: its total clicks and a remark on its leading labels.

    ``per_city`` holds one row per group and label with ``click_count``. The
    leaders are sorted by clicks descending, then label ascending. The array
    collected per group is bounded by the number of labels (cities), not by
    clicks.
    """
    grouped = per_city.groupBy(*keys).agg(
        F.sum("click_count").alias("click_count"),
        F.sort_array(
            F.collect_list(F.struct((-F.col("click_count")).alias("neg"), F.col(label).alias("name"),
                                    F.col("click_count").alias("clicks")))
        ).alias("_leaders"),
    )
    return grouped.select(
        *keys, "click_count",
        remark(F.col("_leaders"), F.col("click_count"), top=top, other=other,
               whole_percent=whole_percent).alias("city_remark"),
    )


def city_remark(actions: DataFrame, cities: DataFrame, top: int = 2, other: str | None = "other",
                whole_percent: bool = False) -> DataFrame:
    """Per area and product: clicks and a text naming the two leading cities."""
    return share_remarks(area_city_clicks(actions, cities), ["area", "product_id"], top=top, other=other,
                         whole_percent=whole_percent)


def area_product_rank(actions: DataFrame, cities: DataFrame, n: int = 3) -> DataFrame:
    """Products ranked 1 to ``n`` by clicks in each area, ties sharing a rank."""
    counts = area_product_clicks(actions, cities)
    return top_n(counts, ["area"], [F.col("click_count").desc()], n, ties=True).select(
        "area", "product_id", "click_count", F.col("rank").cast("int").alias("rank")
    )


def daily_area_top_products(actions: DataFrame, cities: DataFrame, n: int = 3) -> DataFrame:
    """Per load day and area, products ranked 1 to ``n`` by clicks, ties sharing a rank."""
    clicks = area_clicks(actions, cities).withColumn("date", calendar_date("date")).where(F.col("date").isNotNull())
    counts = clicks.groupBy("date", "area", "product_id").agg(F.count(F.lit(1)).alias("click_count"))
    return top_n(counts, ["date", "area"], [F.col("click_count").desc()], n, ties=True).select(
        "date", "area", "product_id", "click_count", F.col("rank").cast("int").alias("rank")
    )

"""The area report: each area's most clicked products with a city remark.

Clicks are counted once per (area, product, city); product totals and the
city remark come from one aggregation of those counts, the rank keeps ties
(so an area can list more than three products), and product names are
joined last, so a product missing from the catalogue still takes its rank
and then drops out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.areas import area_city_clicks, share_remarks
from ..operators.ranking import top_n


def area_report(actions: DataFrame, cities: DataFrame, products: DataFrame, n: int = 3,
                top_cities: int = 2, other: str | None = "other", whole_percent: bool = False) -> DataFrame:
    """Top ``n`` products per area (ties kept) with names and the city remark."""
    per_product = share_remarks(area_city_clicks(actions, cities), ["area", "product_id"], top=top_cities,
                                other=other, whole_percent=whole_percent)
    ranked = top_n(per_product, ["area"], [F.col("click_count").desc()], n, ties=True)
    named = ranked.join(products.select("product_id", "product_name"), "product_id", "inner")
    return named.select("area", "product_id", "product_name", "click_count", "city_remark")

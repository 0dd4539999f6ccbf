"""Search keyword popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import top_rows


def normalized_keyword(column="search_keyword"):
    """Keyword trimmed of surrounding white space and lower-cased."""
    column = F.col(column) if isinstance(column, str) else column
    return F.lower(F.regexp_replace(column, r"(?U)^\s+|\s+$", ""))


def top_search_keywords(actions: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most searched keywords, by count descending then keyword."""
    counts = (
        actions.where(F.col("search_keyword").isNotNull())
        .select(normalized_keyword().alias("keyword"))
        .where(F.col("keyword") != "")
        .groupBy("keyword")
        .agg(F.count(F.lit(1)).alias("search_count"))
    )
    return top_rows(counts, [-F.col("search_count"), F.col("keyword")], n).select(
        "keyword", "search_count", "rank"
    )

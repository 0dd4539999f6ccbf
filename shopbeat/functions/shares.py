"""Shares of a group in tenths of a percent and their text rendering.

Shares are computed in integer tenths so the text never depends on floating
point: ``share_tenths(2, 3)`` is 667 and renders as ``66.7%``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def share_tenths(count, total) -> Column:
    """``count * 1000 / total`` rounded half up to a whole number of tenths."""
    count = F.col(count) if isinstance(count, str) else count
    total = F.col(total) if isinstance(total, str) else total
    return ((F.lit(2000) * count + total) / (F.lit(2) * total)).cast("long")


def whole_percent_tenths(count, total) -> Column:
    """The share in whole percent, truncated, expressed in tenths."""
    count = F.col(count) if isinstance(count, str) else count
    total = F.col(total) if isinstance(total, str) else total
    return ((F.lit(100) * count) / total).cast("long") * 10


def percent_text(tenths: Column) -> Column:
    """Render tenths of a percent as ``12.3%``."""
    return F.concat(
        (tenths / 10).cast("long").cast("string"),
        F.lit("."),
        (tenths % 10).cast("string"),
        F.lit("%"),
    )


def remark(leaders: Column, total: Column, top: int = 2, other: str | None = "other",
           whole_percent: bool = False) -> Column:
    """Text naming the leading cities of a group and their shares.

    ``leaders`` is an array of ``struct(name, clicks)`` already sorted by
    clicks descending, then name; ``total`` is the group's clicks. The first
    ``top`` entries are listed as ``name:share%`` joined by commas; when the
    group has more entries and ``other`` is set, ``other:x%`` follows with the
    rest of 100%.
    """
    tenths = whole_percent_tenths if whole_percent else share_tenths
    shown = F.slice(leaders, 1, top)
    shown = F.transform(shown, lambda e: F.struct(e["name"].alias("name"), tenths(e["clicks"], total).alias("tenths")))
    items = F.transform(shown, lambda e: F.concat(e["name"], F.lit(":"), percent_text(e["tenths"])))
    text = F.array_join(items, ",")
    if other is None:
        return text
    rest = F.lit(1000) - F.aggregate(shown, F.lit(0).cast("long"), lambda acc, e: acc + e["tenths"])
    return F.when(
        F.size(leaders) > top,
        F.concat(text, F.lit("," + other + ":"), percent_text(rest)),
    ).otherwise(text)

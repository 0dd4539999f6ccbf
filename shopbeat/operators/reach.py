"""Approximate distinct counts per group, from one fixed-size sketch a group.

Every task reduces its rows to sketches before the shuffle, so a group with billions of rows costs no
more than one with ten, and the estimate is made the same way for groups of every size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_reach(df: DataFrame, keys: list[str], column: str, alias: str, log_registers: int = 14) -> DataFrame:
    """Per group of ``keys``: the number of distinct non-null ``column`` values, as a double.

    The relative error is about ``1.04 / sqrt(2 ** log_registers)``, 0.8% by default.
    """
    sketch = F.hll_sketch_agg(column, log_registers)
    return df.groupBy(*keys).agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias(alias))

"""Data-quality steps for the action table: repeats and malformed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import has_bad_element, is_wall_clock

BAD_TIME = "bad_time"
BAD_LIST = "bad_list"
LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]


def dedupe_actions(actions: DataFrame) -> DataFrame:
    """One row per distinct action row; nulls compare equal.

    Repeats share their session and day, so rows meet by these. Neighbouring
    rows of a session then stay together, which keeps the shuffle and the
    written table small.
    """
    return actions.repartition("session_id", "date").distinct()


def quality_reason():
    """Column: ``bad_time``, ``bad_list`` or null for a clean row."""
    bad_list = None
    for name in LIST_COLUMNS:
        cond = has_bad_element(name)
        bad_list = cond if bad_list is None else bad_list | cond
    return F.when(~is_wall_clock("action_time"), F.lit(BAD_TIME)).when(bad_list, F.lit(BAD_LIST))


def validate_actions(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split actions into clean rows and a quarantine with a ``reason``.

    A row is quarantined for an action time that is not exactly
    ``yyyy-MM-dd HH:mm:ss``, else for an id list that holds an element which
    is not an integer (an empty element or empty list included).
    """
    tagged = actions.withColumn("reason", quality_reason())
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return clean, quarantine


OUTCOME = "outcome"
CLEAN = "clean"


def write_validated(actions: DataFrame, folder: str) -> DataFrame:
    """Write the clean rows and the quarantine in one pass; return the quarantine.

    Rows are tagged once and written partitioned by outcome: the clean action
    table is the ``outcome=clean`` folder, the quarantine the ``bad_time``
    and ``bad_list`` folders (see :func:`read_clean` and
    :func:`read_quarantine`). One scan of the actions feeds both tables.
    """
    tagged = actions.withColumn(OUTCOME, F.coalesce(quality_reason(), F.lit(CLEAN)))
    tagged.write.partitionBy(OUTCOME).parquet(folder)
    return read_quarantine(actions.sparkSession, folder, actions.schema)


def read_clean(spark, folder: str, schema) -> DataFrame:
    """The clean action table written by :func:`write_validated`."""
    return spark.read.schema(schema).parquet(f"{folder}/{OUTCOME}={CLEAN}")


def read_quarantine(spark, folder: str, schema) -> DataFrame:
    """The quarantined rows written by :func:`write_validated`, with their ``reason``."""
    fields = list(schema.fields) + [T.StructField(OUTCOME, T.StringType())]
    tagged = spark.read.schema(T.StructType(fields)).parquet(folder)
    return tagged.where(F.col(OUTCOME) != CLEAN).select(*schema.fieldNames(), F.col(OUTCOME).alias("reason"))

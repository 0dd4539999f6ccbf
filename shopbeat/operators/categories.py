"""Counting clicks, orders and payments per category, product and session.

A row's kind is decided first match wins: a click when ``click_category_id``
is not -1, else an order when its order list has an id, else a payment when
its pay list has an id. A click counts once for its category; an order or
payment counts once per id of its list, repeats included.

All counts come from one pass: each row is turned into its (id, kind) items
with a generator, then one ``groupBy`` with conditional counts pivots the
kinds. Partial aggregation runs before the shuffle, so a hot category or a
crawler account costs one partial row per task, not a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import calendar_date, id_list
from .reach import distinct_reach

CLICK, ORDER, PAY = "click", "order", "pay"


def _kind_of(click_id, order_ids, pay_ids):
    return (
        F.when(click_id != -1, F.lit(CLICK))
        .when(F.size(order_ids) > 0, F.lit(ORDER))
        .when(F.size(pay_ids) > 0, F.lit(PAY))
    )


def action_kind():
    """Column: ``click``, ``order``, ``pay`` or null, first match winning."""
    return _kind_of(F.col("click_category_id"), id_list("order_category_ids"), id_list("pay_category_ids"))


def classify_actions(actions: DataFrame) -> DataFrame:
    """Every action row with its ``action_kind`` added."""
    return actions.withColumn("action_kind", action_kind())


def kind_items(actions: DataFrame, click_id: str, order_list: str, pay_list: str, *carry: str) -> DataFrame:
    """One row per counted (id, kind) item of each action, with ``carry`` columns.

    The rows' kinds come from the category columns; the ids from
    ``click_id``, ``order_list`` and ``pay_list`` (category or product
    columns). Each list is parsed once, in its own projection, and the ids
    of the row's kind are exploded.
    """
    parsed = {"order_category_ids": "_order_categories", "pay_category_ids": "_pay_categories"}
    extra = [id_list(name).alias(f"_{name}") for name in (order_list, pay_list) if name not in parsed]
    lists = actions.select(
        *carry,
        F.col("click_category_id").alias("_click_category"),
        id_list("order_category_ids").alias("_order_categories"),
        id_list("pay_category_ids").alias("_pay_categories"),
        F.col(click_id).alias("_click_id"),
        *extra,
    )
    order_ids = F.col(parsed.get(order_list, f"_{order_list}"))
    pay_ids = F.col(parsed.get(pay_list, f"_{pay_list}"))
    kinded = lists.select(
        *carry,
        _kind_of(F.col("_click_category"), F.col("_order_categories"), F.col("_pay_categories")).alias("action_kind"),
        "_click_id", order_ids.alias("_order_ids"), pay_ids.alias("_pay_ids"),
    )
    ids = (
        F.when(F.col("action_kind") == CLICK, F.array(F.col("_click_id")))
        .when(F.col("action_kind") == ORDER, F.col("_order_ids"))
        .when(F.col("action_kind") == PAY, F.col("_pay_ids"))
    )
    return kinded.select(*carry, "action_kind", F.explode(ids).alias("id"))


def category_items(actions: DataFrame, *carry: str) -> DataFrame:
    """One row per counted (category, kind) item of each action, with ``carry`` columns."""
    items = kind_items(actions, "click_category_id", "order_category_ids", "pay_category_ids", *carry)
    return items.select(*carry, F.col("id").alias("category_id"), "action_kind")


def explode_ids(df: DataFrame, column: str, alias: str = "id") -> DataFrame:
    """One row per id of a comma-separated list column, with the other columns."""
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.explode(id_list(column)).alias(alias))


def explode_category_ids(actions: DataFrame) -> DataFrame:
    """One row per id of each row's order list and pay list, whatever the row's kind.

    One scan: each row becomes its two named lists, and each list its ids.
    """
    lists = actions.select(
        "session_id", "action_time",
        F.explode(F.array(
            F.struct(F.lit(ORDER).alias("list_name"), id_list("order_category_ids").alias("ids")),
            F.struct(F.lit(PAY).alias("list_name"), id_list("pay_category_ids").alias("ids")),
        )).alias("_list"),
    )
    return lists.select(
        "session_id", "action_time", F.col("_list.list_name").alias("list_name"),
        F.explode("_list.ids").alias("category_id"),
    )


def _pivot_counts(items: DataFrame, keys: list[str]) -> DataFrame:
    return items.groupBy(*keys).agg(
        F.count_if(F.col("action_kind") == CLICK).alias("click_count"),
        F.count_if(F.col("action_kind") == ORDER).alias("order_count"),
        F.count_if(F.col("action_kind") == PAY).alias("pay_count"),
    )


def category_action_counts(actions: DataFrame) -> DataFrame:
    """Count per category and kind; only pairs that occur are returned."""
    return (
        category_items(actions)
        .groupBy("category_id", "action_kind")
        .agg(F.count(F.lit(1)).alias("action_count"))
    )


def category_counts(actions: DataFrame) -> DataFrame:
    """Click, order and payment counts per category, 0 where a kind is missing."""
    return _pivot_counts(category_items(actions), ["category_id"])


def daily_category_counts(actions: DataFrame) -> DataFrame:
    """Category counts per load day; rows with an invalid date drop."""
    dated = actions.withColumn("_day", calendar_date("date")).where(F.col("_day").isNotNull())
    return _pivot_counts(category_items(dated, "_day"), ["_day", "category_id"]).withColumnRenamed("_day", "date")


def category_counts_by_profession(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Category counts per profession of the acting user (as stored).

    The kind-tagged items are aggregated per user first, so the join to
    users carries one row per user and category instead of one per action.
    """
    per_user = _pivot_counts(category_items(actions, "user_id"), ["user_id", "category_id"])
    joined = per_user.join(users.select("user_id", "professional"), "user_id", "inner")
    return joined.groupBy("professional", "category_id").agg(
        F.sum("click_count").alias("click_count"),
        F.sum("order_count").alias("order_count"),
        F.sum("pay_count").alias("pay_count"),
    )


def product_action_counts(actions: DataFrame) -> DataFrame:
    """Click, order and payment counts per product id above 0.

    Click rows count their ``click_product_id``; order and pay rows count
    each id of their product list. Product and category lists are not paired.
    """
    items = kind_items(actions, "click_product_id", "order_product_ids", "pay_product_ids")
    products = items.select(F.col("id").alias("product_id"), "action_kind")
    return _pivot_counts(products.where(F.col("product_id") > 0), ["product_id"])


def session_clicks(actions: DataFrame) -> DataFrame:
    """Click rows per category and session (session ids compared whole)."""
    return (
        actions.where(F.col("click_category_id") != -1)
        .groupBy(F.col("click_category_id").alias("category_id"), "session_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def category_session_funnel(actions: DataFrame, by_day: bool = False) -> DataFrame:
    """Per category, distinct sessions that clicked, ordered, paid, and clicked and paid.

    Items are first reduced to one row per category and session with three
    flags, then summed per category: two aggregations over pre-reduced rows
    instead of four distinct counts. With ``by_day`` the funnel is kept per
    load day (rows with an invalid date drop) and sessions are counted
    within each day.
    """
    if by_day:
        dated = actions.withColumn("_day", calendar_date("date")).where(F.col("_day").isNotNull())
        items, keys = category_items(dated, "_day", "session_id"), ["_day"]
    else:
        items, keys = category_items(actions, "session_id"), []
    per_session = (
        items.groupBy(*keys, "category_id", "session_id")
        .agg(
            F.max((F.col("action_kind") == CLICK).cast("int")).alias("_c"),
            F.max((F.col("action_kind") == ORDER).cast("int")).alias("_o"),
            F.max((F.col("action_kind") == PAY).cast("int")).alias("_p"),
        )
    )
    funnel = per_session.groupBy(*keys, "category_id").agg(
        F.sum("_c").cast("long").alias("clicked_sessions"),
        F.sum("_o").cast("long").alias("ordered_sessions"),
        F.sum("_p").cast("long").alias("paid_sessions"),
        F.sum(F.col("_c") * F.col("_p")).cast("long").alias("click_pay_sessions"),
    )
    return funnel.withColumnRenamed("_day", "date") if by_day else funnel


def category_session_reach(actions: DataFrame) -> DataFrame:
    """Approximate distinct sessions that clicked each category.

    One HyperLogLog sketch per category, so every count is an estimate.
    """
    clicks = actions.where(F.col("click_category_id") != -1).select(
        F.col("click_category_id").alias("category_id"), "session_id"
    )
    return distinct_reach(clicks, ["category_id"], "session_id", "session_reach")


def category_conversion_rates(actions: DataFrame) -> DataFrame:
    """Per category: its counts and how clicks turn into orders and orders into payments.

    ``order_rate`` is orders per click and ``pay_rate`` payments per order,
    null when the denominator is 0. One row per category with any count.
    """
    counts = category_counts(actions)
    return counts.select(
        "category_id", "click_count", "order_count", "pay_count",
        F.try_divide(F.col("order_count").cast("double"), F.col("click_count").cast("double")).alias("order_rate"),
        F.try_divide(F.col("pay_count").cast("double"), F.col("order_count").cast("double")).alias("pay_rate"),
    )

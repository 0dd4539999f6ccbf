"""Filters that select the actions a report covers.

Each filter returns the kept action rows unchanged, repeats included. Filters
on user attributes or cities are semi joins against the filtered dimension,
so an action row is never duplicated and only the join key is shuffled; the
planner broadcasts the dimension side when its measured size allows and AQE
splits a hot user's partition. Date bounds are also stated on the raw text so
they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import id_list
from ..functions.times import is_calendar_date
from .conditions import Conditions


def _lower_trim(column):
    return F.lower(F.regexp_replace(column, r"(?U)^\s+|\s+$", ""))


def filter_date_range(actions: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Keep actions whose load ``date`` lies strictly between the bounds.

    Either bound may be ``None``. Rows whose date is not a valid
    ``yyyy-MM-dd`` drop when a bound is set. For valid dates the text order
    is the date order, so the bounds compare the stored text: they reach the
    Parquet scan as pushed filters and prune partitions of a date-partitioned
    table, and the validity test runs once per surviving row.
    """
    if start is None and end is None:
        return actions
    cond = F.col("date").isNotNull()
    if start is not None:
        cond = cond & (F.col("date") > F.lit(start.isoformat()))
    if end is not None:
        cond = cond & (F.col("date") < F.lit(end.isoformat()))
    return actions.where(cond & is_calendar_date("date"))


def user_predicate(conditions: Conditions):
    """The predicate on ``user_info`` columns, or None when no user condition is set."""
    cond = None

    def both(a, b):
        return b if a is None else a & b

    if conditions.start_age is not None:
        cond = both(cond, F.col("age") > F.lit(conditions.start_age))
    if conditions.end_age is not None:
        cond = both(cond, F.col("age") < F.lit(conditions.end_age))
    if conditions.professionals:
        cond = both(cond, F.col("professional").isin(list(conditions.professionals)))
    if conditions.gender:
        cond = both(cond, F.upper(F.trim(F.col("gender"))) == F.lit(conditions.gender.strip().upper()))
    return cond


def filter_users(actions: DataFrame, users: DataFrame, conditions: Conditions) -> DataFrame:
    """Keep actions whose user satisfies the user conditions.

    With no user condition every action stays, including those of users
    missing from ``users``; with one, such actions drop.
    """
    cond = user_predicate(conditions)
    if cond is None:
        return actions
    kept = users.where(cond).select("user_id")
    return actions.join(kept, "user_id", "left_semi").select(*actions.columns)


def filter_age_range(actions: DataFrame, users: DataFrame, start: int | None, end: int | None) -> DataFrame:
    """Keep actions of users whose age lies strictly between the bounds."""
    return filter_users(actions, users, Conditions(start_age=start, end_age=end))


def filter_profession(actions: DataFrame, users: DataFrame, professions) -> DataFrame:
    """Keep actions of users whose profession is exactly one of ``professions``."""
    return filter_users(actions, users, Conditions(professionals=tuple(professions)))


def filter_gender(actions: DataFrame, users: DataFrame, gender: str | None) -> DataFrame:
    """Keep actions of users of one gender, compared trimmed and upper-cased."""
    return filter_users(actions, users, Conditions(gender=gender or None))


def filter_city(actions: DataFrame, cities: DataFrame, names) -> DataFrame:
    """Keep actions that took place in a city named exactly as one of ``names``."""
    names = list(names)
    if not names:
        return actions
    kept = cities.where(F.col("city_name").isin(names)).select("city_id")
    return actions.join(kept, "city_id", "left_semi").select(*actions.columns)


def filter_keywords(actions: DataFrame, keywords, searches: DataFrame | None = None) -> DataFrame:
    """Keep every action of the sessions that searched for one of ``keywords``.

    Keywords compare trimmed of surrounding white space and lower-cased. The
    sessions are found among ``searches`` (by default ``actions`` itself), so
    other filters on rows do not hide a session's search.
    """
    wanted = sorted({_kw.strip().lower() for _kw in keywords if _kw.strip()})
    if not wanted:
        return actions
    searches = actions if searches is None else searches
    sessions = (
        searches.where(_lower_trim(F.col("search_keyword")).isin(wanted))
        .select("session_id")
        .distinct()
    )
    return actions.join(sessions, "session_id", "left_semi").select(*actions.columns)


def filter_categories(actions: DataFrame, category_ids) -> DataFrame:
    """Keep actions that click, order or pay in one of ``category_ids``."""
    ids = [int(c) for c in category_ids]
    if not ids:
        return actions
    wanted = F.array(*[F.lit(c).cast("long") for c in ids])
    cond = (
        F.col("click_category_id").isin(ids)
        | F.arrays_overlap(id_list("order_category_ids"), wanted)
        | F.arrays_overlap(id_list("pay_category_ids"), wanted)
    )
    return actions.where(F.coalesce(cond, F.lit(False)))


def product_clicks(actions: DataFrame) -> DataFrame:
    """Keep actions that clicked a product (``click_product_id > 0``)."""
    return actions.where(F.col("click_product_id") > 0)


def filter_actions(actions: DataFrame, users: DataFrame, cities: DataFrame, conditions) -> DataFrame:
    """Apply a whole condition document, every set condition ANDed.

    ``conditions`` is a :class:`Conditions` or a condition document. Returns
    the kept action rows with the action columns only.
    """
    if not isinstance(conditions, Conditions):
        conditions = Conditions.from_document(conditions)
    kept = filter_date_range(actions, conditions.start_date, conditions.end_date)
    kept = filter_categories(kept, conditions.category_ids)
    kept = filter_users(kept, users, conditions)
    kept = filter_city(kept, cities, conditions.cities)
    kept = filter_keywords(kept, conditions.keywords, searches=actions)
    return kept.select(*actions.columns)

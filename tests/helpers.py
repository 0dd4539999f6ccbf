"""Small hand-built tables for the edge-case tests."""

from __future__ import annotations

from datetime import datetime, timezone

from shopbeat import schemas

ACTION_DEFAULTS = {
    "date": "2019-12-01",
    "user_id": 1,
    "session_id": "s1",
    "page_id": 1,
    "action_time": "2019-12-01 10:00:00",
    "search_keyword": None,
    "click_category_id": -1,
    "click_product_id": -1,
    "order_category_ids": None,
    "order_product_ids": None,
    "pay_category_ids": None,
    "pay_product_ids": None,
    "city_id": 1,
}


def actions(spark, *rows):
    """An action table; each row is a dict overriding ``ACTION_DEFAULTS``."""
    data = [tuple({**ACTION_DEFAULTS, **row}[c] for c in schemas.ACTION_COLUMNS) for row in rows]
    return spark.createDataFrame(data, schemas.ACTIONS)


def users(spark, *rows):
    """A user table from (user_id, age, professional, gender) tuples."""
    data = [(uid, f"u{uid}", f"User {uid}", age, prof, gender) for uid, age, prof, gender in rows]
    return spark.createDataFrame(data, schemas.USERS)


def cities(spark, *rows):
    """A city table from (city_id, city_name, area) tuples."""
    return spark.createDataFrame(list(rows), schemas.CITIES)


def products(spark, *rows):
    """A product table from (product_id, product_name) tuples."""
    return spark.createDataFrame([(pid, name, "self-operated") for pid, name in rows], schemas.PRODUCTS)


RECEIVED = datetime(2019, 12, 1, tzinfo=timezone.utc)


def ad_log(spark, *lines, part=0, start_offset=0):
    """An ad log of ``lines`` on one partition with consecutive offsets."""
    data = [(line, part, start_offset + i, RECEIVED) for i, line in enumerate(lines)]
    return spark.createDataFrame(data, schemas.AD_LOG)


def click_lines(n, user, ad, millis=1575158400000, area="North", city="Brisk"):
    """``n`` valid click lines of one user on one ad, one millisecond apart."""
    return [f"{millis + i} {area} {city} {user} {ad}" for i in range(n)]

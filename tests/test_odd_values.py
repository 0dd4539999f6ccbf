"""Values at the edge of what tables may hold: long ids, long lists, line breaks and spaces in text."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopbeat.functions import has_bad_element, id_list
from shopbeat.functions.times import is_wall_clock
from shopbeat.operators import ads

from .helpers import ad_log


def test_nineteen_digit_ids_count(spark):
    user = 1234567890123456789
    row = ads.parse_ad_log(ad_log(spark, f"1575158400000 North Brisk {user} 3")).first()
    assert (row["is_bad"], row["user_id"]) == (False, user)
    lists = spark.createDataFrame([(f"3,{user}",), ("3\n",)], "s string")
    assert [r[0] for r in lists.select(id_list("s")).collect()] == [[3, user], []]


def test_very_long_list_is_validated(spark):
    lists = spark.createDataFrame([(",".join(["17"] * 50_000),)], "s string")
    row = lists.select(has_bad_element("s").alias("bad"), F.size(id_list("s")).alias("n")).first()
    assert (row["bad"], row["n"]) == (False, 50_000)


def test_line_break_after_a_time_is_not_a_time(spark):
    times = spark.createDataFrame([("2019-12-01 10:00:00",), ("2019-12-01 10:00:00\n",)], "t string")
    assert [r[0] for r in times.select(is_wall_clock("t")).collect()] == [True, False]

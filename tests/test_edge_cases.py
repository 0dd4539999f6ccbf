"""Edge cases of the counting, filtering, ranking and parsing rules, on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopbeat.functions import id_list
from shopbeat.operators import ads, areas, categories
from shopbeat.operators.filters import filter_age_range, filter_city, filter_profession
from shopbeat.plans.area import area_report

from .conftest import spark_rows
from .helpers import actions, ad_log, cities, click_lines, products, users


def remark_of(spark, counts, **kwargs):
    rows = [("North", 1, name, n) for name, n in counts]
    per_city = spark.createDataFrame(rows, "area string, product_id bigint, city_name string, click_count bigint")
    return areas.share_remarks(per_city, ["area", "product_id"], **kwargs).collect()[0]["city_remark"]


@pytest.mark.parametrize(
    "counts, default, whole",
    [
        ([("A", 3), ("B", 2), ("C", 1)], "A:50.0%,B:33.3%,other:16.7%", "A:50.0%,B:33.0%"),
        ([("A", 2), ("B", 1)], "A:66.7%,B:33.3%", "A:66.0%,B:33.0%"),
        ([("A", 1), ("B", 1), ("C", 1)], "A:33.3%,B:33.3%,other:33.4%", "A:33.0%,B:33.0%"),
        ([("A", 5)], "A:100.0%", "A:100.0%"),
        ([("A", 15), ("B", 1)], "A:93.8%,B:6.3%", "A:93.0%,B:6.0%"),
        ([("B", 2), ("A", 2), ("C", 5)], "C:55.6%,A:22.2%,other:22.2%", "C:55.0%,A:22.0%"),
    ],
)
def test_city_remark(spark, counts, default, whole):
    assert remark_of(spark, counts) == default
    assert remark_of(spark, counts, whole_percent=True, other=None) == whole


def test_session_ids_with_underscores_stay_whole(spark):
    df = actions(spark, {"click_category_id": 1, "session_id": "a_1"}, {"click_category_id": 1, "session_id": "a_2"})
    got = sorted(r["session_id"] for r in categories.session_clicks(df).collect())
    assert got == ["a_1", "a_2"]


def test_age_bounds_are_exclusive(spark):
    df = actions(spark, *[{"user_id": u} for u in (1, 2, 3, 4)])
    u = users(spark, (1, 20, "x", "F"), (2, 21, "x", "F"), (3, 49, "x", "F"), (4, 50, "x", "F"))
    assert sorted(r["user_id"] for r in filter_age_range(df, u, 20, 50).collect()) == [2, 3]


def test_quotes_are_matched_literally(spark):
    df = actions(spark, {"user_id": 1, "city_id": 1}, {"user_id": 2, "city_id": 2})
    u = users(spark, (1, 30, "o'brien", "F"), (2, 30, "engineer", "F"))
    c = cities(spark, (1, "St'Ives", "North"), (2, "Brisk", "North"))
    assert [r["user_id"] for r in filter_profession(df, u, ["o'brien"]).collect()] == [1]
    assert [r["city_id"] for r in filter_city(df, c, ["St'Ives"]).collect()] == [1]


def test_click_wins_over_order_list(spark):
    df = actions(spark, {"click_category_id": 1, "order_category_ids": "2,3"})
    got = {tuple(r) for r in categories.category_counts(df).collect()}
    assert got == {(1, 1, 0, 0)}


def test_messy_list_counts_only_integers_and_keeps_repeats(spark):
    # deliberately malformed id lists, made up for the test
    df = actions(spark, {"order_category_ids": "1,1,,x,"}, {"pay_category_ids": " 7 , 8x,9"})
    got = {tuple(r) for r in categories.category_counts(df).collect()}
    assert got == {(1, 0, 2, 0), (7, 0, 0, 1), (9, 0, 0, 1)}


def test_id_list_edge_values(spark):
    # deliberately malformed id lists, made up for the test
    df = spark.createDataFrame([("1,1,,x,",), ("",), (None,), (" 12 ,-3,+4",), ("5 6,7",)], "s string")
    got = [r[0] for r in df.select(id_list("s")).collect()]
    assert got == [[1, 1], [], [], [12, -3, 4], [7]]


def test_area_rank_keeps_ties_and_missing_leader_drops_after_ranking(spark):
    rows = []
    for product, clicks in [(1, 5), (2, 4), (3, 3), (4, 3), (5, 2)]:
        rows += [{"click_product_id": product, "click_category_id": 9}] * clicks
    df = actions(spark, *rows)
    c = cities(spark, (1, "Brisk", "North"))
    all_products = products(spark, *[(i, f"p{i}") for i in range(1, 6)])
    assert sorted(r["product_id"] for r in area_report(df, c, all_products).collect()) == [1, 2, 3, 4]
    without_leader = products(spark, *[(i, f"p{i}") for i in range(2, 6)])
    assert sorted(r["product_id"] for r in area_report(df, c, without_leader).collect()) == [2, 3, 4]


def test_blacklist_needs_more_than_threshold_on_one_ad_and_day(spark):
    day2 = 1575158400000 + 86_400_000
    lines = (
        click_lines(100, user=1, ad=1)
        + click_lines(101, user=2, ad=1)
        + click_lines(60, user=3, ad=1) + click_lines(60, user=3, ad=2)
        + click_lines(60, user=4, ad=1) + click_lines(60, user=4, ad=1, millis=day2)
    )
    listed = ads.ad_blacklist(ad_log(spark, *lines)).collect()
    assert [r["user_id"] for r in listed] == [2]


def test_delivery_copies_count_once_but_resent_clicks_count_again(spark):
    log = ad_log(spark, *click_lines(2, user=1, ad=1))
    copies = log.unionByName(log)  # same partition and offset
    resent = ad_log(spark, *click_lines(2, user=1, ad=1), start_offset=10)
    counts = ads.daily_user_ad_clicks(ads.ad_records(copies.unionByName(resent))).collect()
    assert [r["click_count"] for r in counts] == [4]


def test_bad_lines_are_flagged_and_extra_fields_ignored(spark):
    # made-up log lines for the test
    log = ad_log(spark, "1 a b 2", "x a b 2 3", "1 a b 2 3 extra", "1 a  b 2 3", "", None)
    rows = ads.parse_ad_log(log).orderBy("log_offset").collect()
    assert [r["is_bad"] for r in rows] == [True, True, False, True, True, True]
    good = rows[2]
    assert (good["area"], good["city"], good["user_id"], good["ad_id"]) == ("a", "b", 2, 3)
    reasons = [r["reason"] for r in ads.bad_ad_records(log).orderBy("log_offset").collect()]
    assert reasons == ["too_few_fields", "bad_number", "bad_number", "empty_line", "empty_line"]


def test_event_day_in_utc_and_in_a_zone(spark):
    log = ad_log(spark, "1704124800000 a b 2 3")
    row = ads.ad_event_dates(log, "Asia/Shanghai").collect()[0]
    assert row["event_date"] == dt.date(2024, 1, 1)
    assert row["local_date"] == dt.date(2024, 1, 2)


def test_event_day_does_not_depend_on_session_zone(spark):
    log = ad_log(spark, "1704124800000 a b 2 3")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = ads.ad_event_dates(log, "Asia/Shanghai").collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row["event_date"], row["local_date"]) == (dt.date(2024, 1, 1), dt.date(2024, 1, 2))


def test_late_record_counts_under_its_own_day(spark):
    early = 1575158400000
    log = ad_log(spark, *click_lines(1, user=1, ad=1, millis=early + 86_400_000 * 3),
                 *click_lines(1, user=1, ad=1, millis=early))
    days = sorted(r["date"] for r in ads.daily_user_ad_clicks(ads.ad_records(log)).collect())
    assert days == [dt.date(2019, 12, 1), dt.date(2019, 12, 4)]


def test_typed_binding_of_malformed_times(spark):
    from shopbeat.sources.tables import typed_actions

    # deliberately malformed times and dates, made up for the test
    df = actions(spark, {"action_time": "2019/12/01 10:00:00"}, {"action_time": "2019-12-01T10:00:00"},
                 {"action_time": ""}, {"action_time": None}, {"action_time": "2019-02-30 10:00:00"},
                 {"action_time": "2019-12-01 23:59:59", "date": "2019-13-01"})
    rows = typed_actions(df).collect()
    assert [r["action_time"] for r in rows[:5]] == [None] * 5
    assert rows[5]["action_time"] == dt.datetime(2019, 12, 1, 23, 59, 59)
    assert rows[5]["date"] is None


def test_share_tenths_rounds_half_up(spark):
    df = spark.createDataFrame([(2, 3), (1, 8), (1, 16)], "n bigint, t bigint")
    from shopbeat.functions import share_tenths

    assert [r[0] for r in df.select(share_tenths("n", "t")).collect()] == [667, 125, 63]


def test_page_moves_include_repeats_and_skip_bad_times(spark):
    from shopbeat.operators.flows import page_flow_conversion, page_transition_counts

    df = actions(
        spark,
        {"page_id": 1, "action_time": "2019-12-01 10:00:00"},
        {"page_id": 1, "action_time": "2019-12-01 10:00:00"},
        {"page_id": 2, "action_time": "2019-12-01 10:00:01"},
        {"page_id": 9, "action_time": "2019/12/01 10:00:00"},
        {"page_id": 3, "action_time": "2019-12-01 10:00:01"},
    )
    moves = {(r[0], r[1]): r[2] for r in page_transition_counts(df).collect()}
    assert moves == {(1, 1): 1, (1, 2): 1, (2, 3): 1}
    flow = {r["from_page"]: (r["move_count"], r["visit_count"], r["rate"]) for r in page_flow_conversion(df).collect()}
    assert flow[1] == (1, 2, 0.5) and flow[2] == (1, 1, 1.0) and flow[4] == (0, 0, None)
    assert len(flow) == 6


def test_category_funnel_counts_distinct_sessions(spark):
    df = actions(
        spark,
        {"session_id": "a", "click_category_id": 1}, {"session_id": "a", "click_category_id": 1},
        {"session_id": "a", "pay_category_ids": "1"},
        {"session_id": "b", "order_category_ids": "1,1"},
        {"session_id": "c", "click_category_id": 1},
    )
    row = categories.category_session_funnel(df).where(F.col("category_id") == 1).collect()[0]
    assert tuple(row)[1:] == (2, 1, 1, 1)


def test_page_moves_do_not_depend_on_the_time_slices(spark):
    from shopbeat.operators.flows import page_transition_counts

    rows = []
    for i, (minute, page) in enumerate([(58, 1), (59, 2), (59, 2), (0, 3), (1, 1), (1, 4), (30, 5)]):
        hour = 10 if minute >= 58 else 11
        rows.append({"session_id": "hot", "page_id": page, "action_time": f"2019-12-01 {hour}:{minute:02d}:00"})
    rows += [{"session_id": "other", "page_id": 7, "action_time": "2019-12-02 00:00:00"},
             {"session_id": "other", "page_id": 6, "action_time": "2019-12-01 23:59:59"}]
    df = actions(spark, *rows)
    by_slice = {n: spark_rows(page_transition_counts(df, slice_chars=n)) for n in (10, 13, 16, 19)}
    assert by_slice[10] == by_slice[13] == by_slice[16] == by_slice[19]
    assert by_slice[13] == [(1, 2, 1), (1, 4, 1), (2, 2, 1), (2, 3, 1), (3, 1, 1), (4, 5, 1), (6, 7, 1)]


def test_click_time_out_of_timestamp_range_is_a_bad_number(spark):
    # made-up log lines for the test: epoch values beyond what a timestamp holds
    log = ad_log(spark, "999999999999999999 a b 2 3", "-999999999999999999 a b 2 3", "1575158400000 a b 2 3")
    rows = ads.parse_ad_log(log).orderBy("log_offset").collect()
    assert [r["is_bad"] for r in rows] == [True, True, False]
    assert [r["reason"] for r in ads.bad_ad_records(log).collect()] == ["bad_number", "bad_number"]

"""Searches that lead to clicks: which sessions count, and how often the searches are shuffled."""

from __future__ import annotations

from shopbeat.operators.visits import keyword_category_conversion

from .helpers import actions


def search(session, keyword, second):
    return {"session_id": session, "search_keyword": keyword, "action_time": f"2019-12-01 10:00:{second:02d}"}


def click(session, category, second):
    return {"session_id": session, "click_category_id": category, "action_time": f"2019-12-01 10:00:{second:02d}"}


def test_searches_are_shuffled_once_for_join_and_count(spark):
    found = keyword_category_conversion(actions(spark, search("a", "tea", 1), click("a", 7, 2)))
    assert [tuple(r) for r in found.collect()] == [("tea", 7, 1, 1, 1.0)]
    plan = found._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert "ReusedExchange" in plan


def test_searches_without_a_session_count_but_never_convert(spark):
    rows = [search(None, "tea", 1), click(None, 7, 2), search("", " Tea ", 1), click("", 7, 2), search("a", "tea", 3),
            click("a", 7, 3), click("a", 8, 4), search("b", " ", 1), click("b", 7, 5)]
    found = keyword_category_conversion(actions(spark, *rows, *rows))
    assert {tuple(r) for r in found.collect()} == {("tea", 7, 3, 1, 1 / 3), ("tea", 8, 3, 1, 1 / 3)}

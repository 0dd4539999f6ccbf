"""Wide action rows move once, next to their session's other rows, and are not sorted to meet their users."""

from __future__ import annotations

import re
from shopbeat.operators.quality import dedupe_actions
from shopbeat.operators.visits import daily_session_report

from .helpers import actions, users


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(df) -> list[str]:
    return [re.sub(r"#\d+", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan(df))]


def test_repeats_meet_by_session_and_day(spark):
    rows = actions(spark, {}, {}, {"city_id": None}, {"city_id": None}, {"session_id": None}, {"session_id": None}, {"date": None})
    found = dedupe_actions(rows)
    assert shuffles(found) == ["session_id, date"]
    assert found.count() == 4


def test_session_report_moves_rows_by_session(spark):
    late = {"date": "2019-12-02", "action_time": "2019-12-01 10:00:08"}
    report = daily_session_report(actions(spark, {}, {}, late, late, {"session_id": "s2"}))
    assert shuffles(report)[-1] == "session_id, date"
    assert [tuple(r)[1:] for r in report.collect()] == [(2, 1, 0, 4.0)]

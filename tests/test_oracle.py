"""Every job with reference SQL returns exactly what the SQL returns.

The SQL runs in DuckDB over the same Parquet tables; rows are compared as
multisets. Runs on the sf0.01 tables and on the odd tables (nulls, repeated
rows, repeated keys). Task ids are not compared: they are new per run.
"""

from __future__ import annotations

import pytest

from shopbeat.oracle import oracle_queries

from .conftest import data_dir, duck, duck_rows, spark_rows
from .registry import JOBS

SQL = oracle_queries()
NAMES = sorted(name for name in SQL if name in JOBS)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, folder, name):
    df = JOBS[name](spark, folder)
    if "task_id" in df.columns:
        df = df.drop("task_id")
    cols, expected = duck_rows(duck(folder), SQL[name])
    assert df.columns == cols
    got = spark_rows(df)
    assert len(got) == len(expected)
    assert got == expected


def test_every_condition_of_the_document_at_once(spark):
    from shopbeat.operators import filter_actions
    from shopbeat.sources.tables import ShopTables

    folder = data_dir("sf0.01")
    document = ('{startDate:"2019-11-30", endDate:"2020-01-02", startAge:"18", endAge:"", '
                'professionals:["engineer","manager","student"], city:["Brisk","Istel","Calder"], gender:"m", '
                'keywords:"café table,desk lamp,WOOL socks", categoryIds:"3,7,12,46"}')
    t = ShopTables(spark, folder)
    got = spark_rows(filter_actions(t.actions, t.users, t.cities, document))
    sql = """
        SELECT a.* FROM user_visit_action a
        WHERE regexp_full_match(a.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(a.date AS DATE) IS NOT NULL
          AND a.date > '2019-11-30' AND a.date < '2020-01-02'
          AND a.user_id IN (SELECT user_id FROM user_info
                            WHERE age > 18 AND professional IN ('engineer', 'manager', 'student')
                              AND upper(trim(gender)) = 'M')
          AND a.city_id IN (SELECT city_id FROM city_info WHERE city_name IN ('Brisk', 'Istel', 'Calder'))
          AND a.session_id IN (SELECT session_id FROM user_visit_action
                               WHERE lower(trim(search_keyword)) IN ('café table', 'desk lamp', 'wool socks'))
          AND (a.click_category_id IN (3, 7, 12, 46)
               OR list_has_any(list_transform(list_filter(string_split(coalesce(a.order_category_ids, ''), ','),
                    lambda e: regexp_full_match(trim(e), '[+-]?[0-9]+')), lambda e: CAST(trim(e) AS BIGINT)), [3, 7, 12, 46])
               OR list_has_any(list_transform(list_filter(string_split(coalesce(a.pay_category_ids, ''), ','),
                    lambda e: regexp_full_match(trim(e), '[+-]?[0-9]+')), lambda e: CAST(trim(e) AS BIGINT)), [3, 7, 12, 46]))
    """
    _, expected = duck_rows(duck(folder), sql)
    assert got == expected
    assert got

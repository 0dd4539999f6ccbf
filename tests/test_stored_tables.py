"""Partitioned tables, jobs over a catalog database, and exports that a repeated task does not double."""

from __future__ import annotations

import pytest

from shopbeat import schemas
from shopbeat.plans import reports
from shopbeat.sources.tables import (
    ShopTables,
    _by_partition,
    read_partitioned,
    reload_dates,
    save_table,
    store_partitioned,
)

from .conftest import data_dir, spark_rows
from .helpers import actions

DAYS = ["2019-12-01", "2019-12-02", "", None]


def test_empty_and_null_dates_survive_partitioning(spark, tmp_path):
    source = actions(spark, *({"date": day, "page_id": n} for n, day in enumerate(DAYS)))
    store_partitioned(source, f"{tmp_path}/actions", "date")
    assert spark_rows(read_partitioned(spark, f"{tmp_path}/actions", schemas.ACTIONS)) == spark_rows(source)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS odd_dates LOCATION '{tmp_path}/db'")
    assert spark_rows(save_table(source, "odd_dates.actions", "date")) == spark_rows(source)


def test_each_date_is_written_to_one_file(spark, tmp_path):
    source = actions(spark, *({"date": DAYS[n % 2], "page_id": n} for n in range(400))).repartition(8)
    store_partitioned(source, f"{tmp_path}/actions", "date")
    assert len(spark.read.parquet(f"{tmp_path}/actions").inputFiles()) == 2


def test_the_partitioning_copy_is_made_after_the_shuffle(spark):
    plan = _by_partition(actions(spark, {}), "date")._jdf.queryExecution().optimizedPlan().toString()
    above, _, below = plan.partition("RebalancePartitions")  # the plan lists its last step first
    assert "date_partition" in above and below and "date_partition" not in below


def test_a_reloaded_date_without_rows_ends_empty(spark, tmp_path):
    path = f"{tmp_path}/actions"
    store_partitioned(actions(spark, *({"date": day} for day in DAYS)), path, "date")
    fresh = actions(spark, {"date": DAYS[0], "page_id": 9}, {"date": DAYS[0], "page_id": 9}, {"date": ""})
    for _ in range(2):
        found = reload_dates(path, fresh, [*DAYS[:2], "2019-12-09"])
        assert sorted((r["date"] or "null", r["page_id"]) for r in found.collect()) == [
            ("2019-12-01", 9), ("null", 1), ("null", 1)]
        assert found.where("date = ''").count() == 1


def test_jobs_read_a_catalog_database_like_a_folder(spark):
    root = data_dir("sf0.001")
    first = reports.catalog_reports_run(spark, root, "shop_test")
    again = reports.catalog_reports_run(spark, root, "shop_test")
    assert spark_rows(first) == spark_rows(again) == spark_rows(reports.area_top_products(spark, root))
    stored = ShopTables(spark, database="shop_test")
    assert spark_rows(stored.actions) == spark_rows(ShopTables(spark, root).actions)
    assert spark_rows(reports.category_counts(spark, stored)) == spark_rows(reports.category_counts(spark, root))
    runs = [{r[0] for r in spark.table(f"shop_test.{name}").select("task_id").distinct().collect()}
            for name in ("category_top", "category_session_top")]
    assert runs[0] == runs[1] and len(runs[0]) == 2

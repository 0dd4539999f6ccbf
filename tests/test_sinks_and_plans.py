"""Writers round-trip their input; approximate counts stay close; plans stay native."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from shopbeat.operators import ads, categories
from shopbeat.plans import reports
from shopbeat.plans.ad_state import merge_blacklist, stored_blacklist, upsert_counters
from shopbeat.sources.ad_topic import read_ad_log_lines
from shopbeat.sources.tables import ShopTables, read_partitioned, reload_dates, store_partitioned
from shopbeat import schemas
from shopbeat.streaming.sinks import write_batch

from .conftest import data_dir, spark_rows


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def test_published_lines_read_back_and_parse_to_the_same_values(spark, root):
    path = f"{tempfile.mkdtemp(prefix='lines-')}/out"
    lines = reports.publish_ad_log(spark, root, path=path)
    assert spark_rows(read_ad_log_lines(spark, path)) == spark_rows(lines.select("line"))
    reparsed = ads.ad_clicks(lines.select(F.col("line"), F.col("source_part").alias("topic_part"),
                                          F.col("source_offset").alias("log_offset"),
                                          F.current_timestamp().alias("received_at")))
    original = ads.ad_records(ShopTables(spark, root).ads_log)
    keep = ["topic_part", "log_offset", "event_time", "area", "city", "user_id", "ad_id"]
    assert spark_rows(reparsed.select(*keep)) == spark_rows(original.select(*keep))


def test_load_action_table_twice_keeps_one_copy(spark, root):
    first = reports.load_action_table(spark, root, table="actions_roundtrip")
    second = reports.load_action_table(spark, root, table="actions_roundtrip")
    source = ShopTables(spark, root).actions
    assert spark_rows(second) == spark_rows(source)
    assert first.count() == source.count()
    assert spark.table("shopbeat.actions_roundtrip").inputFiles()


def test_reload_replaces_only_chosen_dates(spark, root):
    actions = ShopTables(spark, root).actions
    path = f"{tempfile.mkdtemp(prefix='stored-')}/actions"
    doubled = actions.unionByName(actions)
    store_partitioned(doubled, path, "date")
    day = actions.select("date").first()["date"]
    reload_dates(path, actions, [day])
    after = reload_dates(path, actions, [day])
    assert after.where(F.col("date") == day).count() == actions.where(F.col("date") == day).distinct().count()
    assert after.where(F.col("date") != day).count() == doubled.where(F.col("date") != day).count()
    assert read_partitioned(spark, path, schemas.ACTIONS).columns == schemas.ACTION_COLUMNS


def test_validation_writes_clean_and_quarantine_tables(spark, root):
    from shopbeat.operators import quality

    actions = ShopTables(spark, root).actions
    folder = f"{tempfile.mkdtemp(prefix='validated-')}/out"
    quarantine = quality.write_validated(actions, folder)
    clean = quality.read_clean(spark, folder, actions.schema)
    assert set(r["reason"] for r in quarantine.select("reason").distinct().collect()) <= {"bad_time", "bad_list"}
    assert clean.columns == schemas.ACTION_COLUMNS
    assert spark_rows(clean.unionByName(quarantine.drop("reason"))) == spark_rows(actions)
    expected_clean, expected_bad = quality.validate_actions(actions)
    assert spark_rows(clean) == spark_rows(expected_clean)
    assert spark_rows(quarantine) == spark_rows(expected_bad)


def test_upsert_and_merge_are_idempotent(spark, root):
    records = ads.ad_records(ShopTables(spark, root).ads_log)
    cut = F.lit("2019-12-20 00:00:00").cast("timestamp")
    stored = ads.daily_user_ad_clicks(records.where(F.col("received_at") < cut))
    increment = ads.daily_user_ad_clicks(records.where(F.col("received_at") >= cut))
    folder = tempfile.mkdtemp(prefix="state-")
    upsert_counters(stored, f"{folder}/counters", 0)
    write_batch(ads.blacklist(stored, 3), f"{folder}/blacklist", 0)
    merged = merge_blacklist(increment, f"{folder}/counters", f"{folder}/blacklist", 1, threshold=3)
    again = merge_blacklist(increment, f"{folder}/counters", f"{folder}/blacklist", 1, threshold=3)
    expected = ads.blacklist(ads.daily_user_ad_clicks(records), 3)
    assert spark_rows(merged) == spark_rows(expected) == spark_rows(again)
    assert spark_rows(stored_blacklist(spark, f"{folder}/blacklist")) == spark_rows(expected)
    total = upsert_counters(increment, f"{folder}/counters", 1)
    assert spark_rows(total) == spark_rows(ads.daily_user_ad_clicks(records))


@pytest.mark.parametrize("name", ["category_session_reach_approx", "ad_daily_reach_approx"])
def test_approximate_reach_within_five_percent(spark, name):
    root = data_dir("sf0.01")
    t = ShopTables(spark, root)
    if name == "category_session_reach_approx":
        approx = reports.category_session_reach_approx(spark, root)
        exact = (t.actions.where(F.col("click_category_id") != -1)
                 .groupBy(F.col("click_category_id").alias("category_id"))
                 .agg(F.countDistinct("session_id").alias("exact")))
        keys = ["category_id"]
    else:
        approx = reports.ad_daily_reach_approx(spark, root)
        exact = ads.ad_records(t.ads_log).groupBy("date", "ad_id").agg(F.countDistinct("user_id").alias("exact"))
        keys = ["date", "ad_id"]
    joined = approx.join(exact, keys, "full_outer")
    assert joined.where(F.col("exact").isNull() | F.col(approx.columns[-1]).isNull()).count() == 0
    worst = joined.select(F.max(F.abs(F.col(approx.columns[-1]) - F.col("exact")) / F.col("exact"))).first()[0]
    assert worst <= 0.05


@pytest.mark.parametrize("name", ["top_categories", "top_category_sessions", "area_top_products",
                                  "category_counts", "page_flow_conversion", "ad_blacklist", "clean_ad_clicks"])
def test_plans_have_no_python_udf_or_cartesian_product(spark, root, name):
    df = getattr(reports, name)(spark, root)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_category_kinds_are_exclusive(spark, root):
    kinds = categories.classify_actions(ShopTables(spark, root).actions).groupBy("action_kind").count()
    assert {r[0] for r in kinds.collect()} <= {"click", "order", "pay", None}


def test_counter_compaction_keeps_sums_and_repeated_increments_idempotent(spark, root):
    from shopbeat.plans.ad_state import compact_counters, stored_counters

    records = ads.ad_records(ShopTables(spark, root).ads_log)
    cut = F.lit("2019-12-20 00:00:00").cast("timestamp")
    first = ads.daily_user_ad_clicks(records.where(F.col("received_at") < cut))
    second = ads.daily_user_ad_clicks(records.where(F.col("received_at") >= cut))
    table = f"{tempfile.mkdtemp(prefix='state-')}/counters"
    upsert_counters(first, table, 0)
    assert compact_counters(spark, table, 0)
    upsert_counters(second, table, 1)
    upsert_counters(first, table, 0)  # an old increment applied again changes nothing
    assert spark_rows(stored_counters(spark, table)) == spark_rows(ads.daily_user_ad_clicks(records))


def test_catalog_table_reads_back_bound_to_the_schema(spark, root):
    from shopbeat.sources.tables import read_catalog_table

    reports.load_action_table(spark, root)
    stored = read_catalog_table(spark, "user_visit_action", "shopbeat")
    assert stored.columns == schemas.ACTION_COLUMNS
    assert spark_rows(stored) == spark_rows(ShopTables(spark, root).actions)


def test_date_bounds_and_columns_reach_the_scan(spark, root):
    df = reports.filter_actions_job(spark, root).select("session_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(date,2018-11-01)" in plan and "LessThan(date,2019-12-28)" in plan
    assert "ReadSchema: struct<date:string,user_id:bigint,session_id:string>" in plan

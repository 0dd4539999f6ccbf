"""Runnable batch jobs: each takes a session and the folder of the shop's tables.

Each function reads what it needs from ``root`` (``<root>/<table>.parquet``),
or from any :class:`ShopTables` passed in its place, such as those of a catalog
database, and returns the job's result as a lazy DataFrame, except where a job's
purpose is to write a table; those write first and return what they wrote.
Report tables, checkpoints and scratch output live under the session's
shared checkpoint folder (see :mod:`shopbeat.workspace`).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ..operators import ads, areas, categories, flows, keywords, quality, related, segments, visits
from ..operators.conditions import default_conditions
from ..operators.filters import (
    filter_actions,
    filter_age_range,
    filter_categories,
    filter_city,
    filter_date_range,
    filter_gender,
    filter_keywords,
    filter_profession,
    product_clicks,
)
from ..operators.joins import clicks_in, with_cities, with_products, with_users
from ..sources.ad_topic import ad_lines, write_ad_log
from ..sources.tables import ReportTables, ShopTables, ensure_database, save_table, store_tables, typed_actions
from ..workspace import checkpoint_root, job_folder, run_folder
from . import offline
from .area import area_report

START_DATE, END_DATE = date(2018, 11, 1), date(2019, 12, 28)
START_AGE, END_AGE = 20, 50


def _tables(spark: SparkSession, root: str | ShopTables) -> ShopTables:
    checkpoint_root(spark)
    return root if isinstance(root, ShopTables) else ShopTables(spark, root)


def _default_filtered(t: ShopTables) -> DataFrame:
    return filter_actions(t.actions, t.users, t.cities, default_conditions())


def _results(spark: SparkSession) -> str:
    return job_folder(spark, "reports")


# --- scans, stores and quality -------------------------------------------------------------


def scan_actions(spark: SparkSession, root: str) -> DataFrame:
    """The action table bound to its typed schema."""
    return typed_actions(_tables(spark, root).actions)


def load_action_table(spark: SparkSession, root: str, table: str = "user_visit_action",
                      database: str = "shopbeat") -> DataFrame:
    """Store the action table as a managed table partitioned by date and read it back.

    The table lives in ``database``; a database the catalog does not know yet
    is created in a new folder under the checkpoint root.
    """
    actions = _tables(spark, root).actions
    ensure_database(spark, database, run_folder(spark, "warehouse"))
    return save_table(actions, f"{database}.{table}", partition_by="date")


def dedupe_actions(spark: SparkSession, root: str) -> DataFrame:
    """The action table without exact repeated rows (all 13 columns compared, nulls equal)."""
    return quality.dedupe_actions(_tables(spark, root).actions)


def validate_actions(spark: SparkSession, root: str) -> DataFrame:
    """Write clean actions and the quarantine to their tables; return the quarantine."""
    folder = run_folder(spark, "validate_actions")
    return quality.write_validated(_tables(spark, root).actions, f"{folder}/validated")


# --- filters and joins ---------------------------------------------------------------------


def filter_date_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Actions loaded strictly between 2018-11-01 and 2019-12-28 (the standing date bounds)."""
    return filter_date_range(_tables(spark, root).actions, START_DATE, END_DATE)


def filter_age_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Actions of users aged strictly between 20 and 50; unknown users drop."""
    t = _tables(spark, root)
    return filter_age_range(t.actions, t.users, START_AGE, END_AGE)


def filter_profession_job(spark: SparkSession, root: str) -> DataFrame:
    """Actions of users whose profession is exactly engineer or manager."""
    t = _tables(spark, root)
    return filter_profession(t.actions, t.users, ["engineer", "manager"])


def filter_city_job(spark: SparkSession, root: str) -> DataFrame:
    """Actions that took place in the cities named Brisk or Östervik."""
    t = _tables(spark, root)
    return filter_city(t.actions, t.cities, ["Brisk", "Östervik"])


def filter_gender_job(spark: SparkSession, root: str) -> DataFrame:
    """Actions of female users (gender compared trimmed and upper-cased)."""
    t = _tables(spark, root)
    return filter_gender(t.actions, t.users, "F")


def filter_keywords_job(spark: SparkSession, root: str) -> DataFrame:
    """Every action of the sessions that searched for desk lamp or café table."""
    return filter_keywords(_tables(spark, root).actions, ["desk lamp", "café table"])


def filter_categories_job(spark: SparkSession, root: str) -> DataFrame:
    """Actions that click, order or pay in category 3, 7 or 12."""
    return filter_categories(_tables(spark, root).actions, [3, 7, 12])


def filter_actions_job(spark: SparkSession, root: str) -> DataFrame:
    """Actions kept by the standing condition document."""
    return _default_filtered(_tables(spark, root))


def product_clicks_job(spark: SparkSession, root: str) -> DataFrame:
    """Actions that clicked a product (product id above 0)."""
    return product_clicks(_tables(spark, root).actions)


def classify_actions(spark: SparkSession, root: str) -> DataFrame:
    """Every action labelled click, order or pay (null for none), first match winning."""
    return categories.classify_actions(_tables(spark, root).actions)


def join_users(spark: SparkSession, root: str) -> DataFrame:
    """Every action with its user's attributes; unknown users keep null attributes."""
    t = _tables(spark, root)
    return with_users(t.actions, t.users)


def join_cities(spark: SparkSession, root: str) -> DataFrame:
    """Actions with their city's name and area; actions in unknown cities drop."""
    t = _tables(spark, root)
    return with_cities(t.actions, t.cities)


def join_products(spark: SparkSession, root: str) -> DataFrame:
    """Product clicks with the product's name and seller label; unknown products drop."""
    t = _tables(spark, root)
    return with_products(product_clicks(t.actions), t.products)


def semi_join_categories(spark: SparkSession, root: str) -> DataFrame:
    """Filtered actions that clicked one of the ten top categories."""
    kept = _default_filtered(_tables(spark, root))
    top = offline.top_categories(kept, 10)
    return clicks_in(kept, top)


# --- category counters -----------------------------------------------------------------------


def explode_category_ids(spark: SparkSession, root: str) -> DataFrame:
    """One row per category id of every order list and pay list."""
    return categories.explode_category_ids(_tables(spark, root).actions)


def category_action_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clicks, orders and payments per category and action kind over all actions."""
    return categories.category_action_counts(_tables(spark, root).actions)


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Click, order and payment counts of every category over all actions."""
    return categories.category_counts(_tables(spark, root).actions)


def daily_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Category click, order and payment counts per load day."""
    return categories.daily_category_counts(_tables(spark, root).actions)


def category_counts_by_profession(spark: SparkSession, root: str) -> DataFrame:
    """Category counts per profession of the acting user (known users only)."""
    t = _tables(spark, root)
    return categories.category_counts_by_profession(t.actions, t.users)


def product_action_counts(spark: SparkSession, root: str) -> DataFrame:
    """Click, order and payment counts per product id over all actions."""
    return categories.product_action_counts(_tables(spark, root).actions)


def category_conversion_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per category: counts, orders per click and payments per order."""
    return categories.category_conversion_rates(_tables(spark, root).actions)


def category_session_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Click rows per category and session over all actions."""
    return categories.session_clicks(_tables(spark, root).actions)


def category_session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per category: sessions that clicked, ordered, paid, and both clicked and paid."""
    return categories.category_session_funnel(_tables(spark, root).actions)


def daily_category_session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per load day and category: sessions that clicked, ordered, paid, and both clicked and paid."""
    return categories.category_session_funnel(_tables(spark, root).actions, by_day=True)


def category_session_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct sessions that clicked each category."""
    return categories.category_session_reach(_tables(spark, root).actions)


def top_search_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most searched keywords, case and surrounding spaces ignored."""
    return keywords.top_search_keywords(_tables(spark, root).actions, 20)


# --- the offline reports -----------------------------------------------------------------------


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 categories over the standing conditions; appended to the category table."""
    report = offline.top_categories(_default_filtered(_tables(spark, root)), 10).checkpoint(eager=True)
    offline.append_report(report.select(*offline.CATEGORY_COLUMNS), _results(spark), "category_top",
                          offline.new_task_id())
    return report


def _session_report(spark: SparkSession, root: str, only_top: bool, n: int) -> tuple[DataFrame, DataFrame]:
    """The report, and its rows as stored under a new task id."""
    kept = _default_filtered(_tables(spark, root))
    if only_top:
        _, sessions = offline.category_and_session_reports(kept, 10, n)
        report = sessions.checkpoint(eager=True)
    else:
        report = offline.session_report(kept, None, n).checkpoint(eager=True)
    stored = offline.append_report(report.select("category_id", "session_id", "click_count"), _results(spark),
                                   "category_session_top", offline.new_task_id())
    return report, stored


def top_category_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The 10 top sessions of each of the 10 top categories."""
    return _session_report(spark, root, only_top=True, n=10)[0]


def all_category_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The 100 top sessions of every clicked category."""
    return _session_report(spark, root, only_top=False, n=100)[0]


def offline_task_run(spark: SparkSession, root: str, document: str | None = None) -> DataFrame:
    """Both offline reports under one new task id; returns the category rows written.

    ``document`` is a condition document (see :class:`Conditions`); the
    standing one is used without it.
    """
    return offline.offline_task_run(_tables(spark, root), _results(spark), conditions=document)


def catalog_reports_run(spark: SparkSession, root: str, database: str = "shop_reports") -> DataFrame:
    """Store the shop's tables in a catalog database and run the category, session and area reports from it.

    The category and session rows are appended to the database's ``category_top`` and ``category_session_top``
    tables under one new task id. Returns the area report.
    """
    names = ["user_visit_action", "user_info", "product_info", "city_info"]
    stored = store_tables(_tables(spark, root), database, names, run_folder(spark, "warehouse"))
    offline.offline_task_run(stored, ReportTables(spark, database=database))
    # kept apart from the stored tables, which the next run replaces
    return area_top_products(spark, stored).checkpoint()


def export_category_report(spark: SparkSession, root: str, url: str | None = None,
                           table: str = "category_top") -> DataFrame:
    """Run the offline reports and append the category rows to a relational table.

    Without ``url`` the rows go to an embedded Derby database in the run's
    folder, which only this process can see.
    """
    if url is None:
        url = f"jdbc:derby:{run_folder(spark, 'export_category_report')}/db;create=true"
    report = offline.offline_task_run(_tables(spark, root), _results(spark))
    return offline.export_category_report(report, url, table)


# --- areas -----------------------------------------------------------------------------------------


def export_session_report(spark: SparkSession, root: str, url: str | None = None,
                          table: str = "category_session_top") -> DataFrame:
    """Append the top sessions of the top categories to a relational table, under the task id they are stored with.

    Without ``url`` the rows go to an embedded Derby database in the run's
    folder, which only this process can see.
    """
    if url is None:
        url = f"jdbc:derby:{run_folder(spark, 'export_session_report')}/db;create=true"
    _, stored = _session_report(spark, root, only_top=True, n=10)
    return offline.export_session_report(stored, url, table)


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the users first seen on each day, how many return after each number of days."""
    return visits.user_retention(_tables(spark, root).actions)


def daily_session_report(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, one-action visits, paying sessions and the median visit length per day."""
    return visits.daily_session_report(_tables(spark, root).actions)


def keyword_category_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per search keyword, how many searching sessions later clicked each category."""
    return visits.keyword_category_conversion(_tables(spark, root).actions)


def ad_payment_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Clicks of each ad, and the payments credited to it as the user's last ad within a day."""
    t = _tables(spark, root)
    return visits.ad_payment_attribution(ads.ad_records(t.ads_log, "user_id", "event_millis", "ad_id"), t.actions)


def related_products(spark: SparkSession, root: str) -> DataFrame:
    """For every clicked product, the ten products most closely tied to it by shared sessions."""
    return related.related_products(_tables(spark, root).actions, 10)


def user_segments(spark: SparkSession, root: str) -> DataFrame:
    """Every acting user with its counts and one of five segments of similar behaviour."""
    return segments.user_segments(_tables(spark, root).actions, 5)


def area_product_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Product clicks per area and product over all actions."""
    t = _tables(spark, root)
    return areas.area_product_clicks(t.actions, t.cities)


def city_shares(spark: SparkSession, root: str) -> DataFrame:
    """Per area, product and city: clicks, the group's total and the city's share."""
    t = _tables(spark, root)
    return areas.city_shares(t.actions, t.cities)


def city_remark(spark: SparkSession, root: str) -> DataFrame:
    """Per area and product: clicks and a remark on the two leading cities."""
    t = _tables(spark, root)
    return areas.city_remark(t.actions, t.cities)


def area_product_rank(spark: SparkSession, root: str) -> DataFrame:
    """Products ranked 1 to 3 by clicks in each area, ties sharing a rank."""
    t = _tables(spark, root)
    return areas.area_product_rank(t.actions, t.cities, 3)


def daily_area_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Products ranked 1 to 3 by clicks per load day and area, ties sharing a rank."""
    t = _tables(spark, root)
    return areas.daily_area_top_products(t.actions, t.cities, 3)


def area_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Top 3 products per area over all actions, named, with the city remark."""
    t = _tables(spark, root)
    return area_report(t.actions, t.cities, t.products, 3)


# --- page flow -------------------------------------------------------------------------------------


def page_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Direct page-to-page moves within sessions over all actions."""
    return flows.page_transition_counts(_tables(spark, root).actions)


def page_flow_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Conversion along the standing page path over the standing conditions."""
    conditions = default_conditions()
    return flows.page_flow_conversion(_default_filtered(_tables(spark, root)), conditions.page_flow)


# --- ads in batch ----------------------------------------------------------------------------------


def _records(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return ads.ad_records(_tables(spark, root).ads_log, *columns)


def parse_ad_log(spark: SparkSession, root: str) -> DataFrame:
    """Every ad-log record with its typed fields and a flag for lines that do not parse."""
    return ads.parse_ad_log(_tables(spark, root).ads_log)


def dedupe_ad_log(spark: SparkSession, root: str) -> DataFrame:
    """The ad log with records delivered twice (same partition and offset) kept once."""
    return ads.dedupe_ad_log(_tables(spark, root).ads_log)


def ad_event_date(spark: SparkSession, root: str) -> DataFrame:
    """Each valid ad record's click time, UTC day and Asia/Shanghai day."""
    return ads.ad_event_dates(_tables(spark, root).ads_log, "Asia/Shanghai")


def daily_user_ad_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Valid ad clicks per UTC day, user and ad over the whole log."""
    return ads.daily_user_ad_clicks(_records(spark, root, "date", "user_id", "ad_id"))


def ad_blacklist(spark: SparkSession, root: str) -> DataFrame:
    """Users who clicked one ad more than 100 times on one UTC day."""
    return ads.ad_blacklist(_tables(spark, root).ads_log, ads.DEFAULT_THRESHOLD)


def blacklist_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Blacklisted users with their account attributes, for review."""
    t = _tables(spark, root)
    return ads.blacklist_user_profiles(ads.ad_blacklist(t.ads_log), t.users)


def daily_city_ad_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Valid ad clicks per UTC day, area, city and ad, as the lines name them."""
    return ads.daily_city_ad_clicks(_records(spark, root, "date", "area", "city", "ad_id"))


def area_top_ads(spark: SparkSession, root: str) -> DataFrame:
    """The three most clicked ads per UTC day and area (ties broken by ad id)."""
    return ads.area_top_ads(_records(spark, root, "date", "area", "city", "ad_id"), 3)


def ad_clicks_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per ad in one-hour windows sliding every ten minutes."""
    return ads.ad_clicks_sliding(_records(spark, root, "event_time", "ad_id"), "1 hour", "10 minutes")


def clean_ad_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Daily clicks per ad after removing every blacklisted user's clicks."""
    counts = ads.daily_user_ad_clicks(_records(spark, root, "date", "user_id", "ad_id"))
    return ads.clean_ad_clicks(counts, ads.blacklist(counts))


def ad_log_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per receiving day: valid records, records received after their click day, and the largest lag."""
    return ads.ad_log_lateness(_records(spark, root, "date", "event_millis", "received_at"))


def ad_daily_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users per UTC day and ad."""
    return ads.ad_daily_reach(_records(spark, root, "date", "ad_id", "user_id"))


def ad_daily_reach_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct users per UTC day and ad."""
    return ads.ad_daily_reach_exact(_records(spark, root, "date", "ad_id", "user_id"))


def area_hourly_ad_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Ad clicks per area and UTC hour of day, with the hour's share of the area."""
    return ads.area_hourly_ad_clicks(_records(spark, root, "area", "event_millis"))


def publish_ad_log(spark: SparkSession, root: str, path: str | None = None, format: str = "text",
                   **options) -> DataFrame:
    """Encode every valid record as a topic line and publish it.

    Without ``path`` the lines go to a text folder in the run's folder.
    Returns the published lines with the record each came from.
    """
    lines = ad_lines(_records(spark, root, "event_millis", "area", "city", "user_id", "ad_id"))
    if format != "kafka" and path is None:
        path = f"{run_folder(spark, 'publish_ad_log')}/lines"
    write_ad_log(lines, path, format, **options)
    return lines


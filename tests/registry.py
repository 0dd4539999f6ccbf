"""Every runnable job of the library by name, for the tests."""

from shopbeat.plans import reports
from shopbeat.streaming import runs

JOBS = {
    "scan_actions": reports.scan_actions,
    "load_action_table": reports.load_action_table,
    "dedupe_actions": reports.dedupe_actions,
    "validate_actions": reports.validate_actions,
    "filter_date_range": reports.filter_date_range_job,
    "filter_age_range": reports.filter_age_range_job,
    "filter_profession": reports.filter_profession_job,
    "filter_city": reports.filter_city_job,
    "filter_gender": reports.filter_gender_job,
    "filter_keywords": reports.filter_keywords_job,
    "filter_categories": reports.filter_categories_job,
    "filter_actions": reports.filter_actions_job,
    "product_clicks": reports.product_clicks_job,
    "classify_actions": reports.classify_actions,
    "join_users": reports.join_users,
    "join_cities": reports.join_cities,
    "join_products": reports.join_products,
    "semi_join_categories": reports.semi_join_categories,
    "explode_category_ids": reports.explode_category_ids,
    "category_action_counts": reports.category_action_counts,
    "category_counts": reports.category_counts,
    "daily_category_counts": reports.daily_category_counts,
    "category_counts_by_profession": reports.category_counts_by_profession,
    "product_action_counts": reports.product_action_counts,
    "category_session_clicks": reports.category_session_clicks,
    "category_conversion_rates": reports.category_conversion_rates,
    "category_session_funnel": reports.category_session_funnel,
    "daily_category_session_funnel": reports.daily_category_session_funnel,
    "category_session_reach_approx": reports.category_session_reach_approx,
    "top_search_keywords": reports.top_search_keywords,
    "top_categories": reports.top_categories,
    "top_category_sessions": reports.top_category_sessions,
    "all_category_sessions": reports.all_category_sessions,
    "offline_task_run": reports.offline_task_run,
    "export_category_report": reports.export_category_report,
    "area_product_clicks": reports.area_product_clicks,
    "city_shares": reports.city_shares,
    "city_remark": reports.city_remark,
    "area_product_rank": reports.area_product_rank,
    "daily_area_top_products": reports.daily_area_top_products,
    "area_top_products": reports.area_top_products,
    "page_transition_counts": reports.page_transition_counts,
    "page_flow_conversion": reports.page_flow_conversion,
    "parse_ad_log": reports.parse_ad_log,
    "dedupe_ad_log": reports.dedupe_ad_log,
    "ad_event_date": reports.ad_event_date,
    "daily_user_ad_clicks": reports.daily_user_ad_clicks,
    "ad_blacklist": reports.ad_blacklist,
    "blacklist_user_profiles": reports.blacklist_user_profiles,
    "daily_city_ad_clicks": reports.daily_city_ad_clicks,
    "area_top_ads": reports.area_top_ads,
    "ad_clicks_sliding": reports.ad_clicks_sliding,
    "clean_ad_clicks": reports.clean_ad_clicks,
    "ad_log_lateness": reports.ad_log_lateness,
    "ad_daily_reach_approx": reports.ad_daily_reach_approx,
    "ad_daily_reach_exact": reports.ad_daily_reach_exact,
    "area_hourly_ad_clicks": reports.area_hourly_ad_clicks,
    "publish_ad_log": reports.publish_ad_log,
    "user_retention": reports.user_retention,
    "daily_session_report": reports.daily_session_report,
    "keyword_category_conversion": reports.keyword_category_conversion,
    "ad_payment_attribution": reports.ad_payment_attribution,
    "catalog_reports_run": reports.catalog_reports_run,
    "related_products": reports.related_products,
    "user_segments": reports.user_segments,
    "export_session_report": reports.export_session_report,
    "read_ad_stream": runs.read_ad_stream_job,
    "stream_ad_blacklist": runs.stream_ad_blacklist,
    "stream_daily_clicks": runs.stream_daily_clicks,
    "stream_state_sink": runs.stream_state_sink,
    "stream_file_sink": runs.stream_file_sink,
    "stream_daily_city_ad_clicks": runs.stream_daily_city_ad_clicks,
    "stream_area_top_ads": runs.stream_area_top_ads,
    "stream_ad_clicks_sliding": runs.stream_ad_clicks_sliding,
    "stream_clean_ad_clicks": runs.stream_clean_ad_clicks,
    "stream_ad_quarantine": runs.stream_ad_quarantine,
    "stream_dedupe_ad_log": runs.stream_dedupe_ad_log,
}

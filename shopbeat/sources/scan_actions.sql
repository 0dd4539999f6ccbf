-- The action table with typed date and time.
SELECT CASE WHEN (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL) THEN TRY_CAST(date AS DATE) END AS date,
       user_id, session_id, page_id,
       CASE WHEN (action_time IS NOT NULL AND regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_STRPTIME(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN TRY_STRPTIME(action_time, '%Y-%m-%d %H:%M:%S') END AS action_time,
       search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids,
       pay_category_ids, pay_product_ids, city_id
FROM user_visit_action

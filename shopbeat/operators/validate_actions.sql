-- Quarantined actions with their reason.
SELECT *, CASE WHEN NOT (action_time IS NOT NULL AND regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_STRPTIME(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'bad_time' ELSE 'bad_list' END AS reason
FROM user_visit_action
WHERE NOT (action_time IS NOT NULL AND regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_STRPTIME(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL) OR (order_category_ids IS NOT NULL AND len(list_filter(string_split(order_category_ids, ','), lambda e: NOT regexp_full_match(trim(e), '[+-]?[0-9]+') OR TRY_CAST(trim(e) AS BIGINT) IS NULL)) > 0) OR (order_product_ids IS NOT NULL AND len(list_filter(string_split(order_product_ids, ','), lambda e: NOT regexp_full_match(trim(e), '[+-]?[0-9]+') OR TRY_CAST(trim(e) AS BIGINT) IS NULL)) > 0) OR (pay_category_ids IS NOT NULL AND len(list_filter(string_split(pay_category_ids, ','), lambda e: NOT regexp_full_match(trim(e), '[+-]?[0-9]+') OR TRY_CAST(trim(e) AS BIGINT) IS NULL)) > 0) OR (pay_product_ids IS NOT NULL AND len(list_filter(string_split(pay_product_ids, ','), lambda e: NOT regexp_full_match(trim(e), '[+-]?[0-9]+') OR TRY_CAST(trim(e) AS BIGINT) IS NULL)) > 0)

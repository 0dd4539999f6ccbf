-- One row per id of every order and pay list.
SELECT session_id, action_time, 'order' AS list_name, unnest(coalesce(list_transform(list_filter(list_transform(string_split(order_category_ids, ','), lambda e: trim(e)), lambda e: regexp_full_match(e, '[+-]?[0-9]+')), lambda e: TRY_CAST(e AS BIGINT)), [])) AS category_id
FROM user_visit_action
UNION ALL
SELECT session_id, action_time, 'pay' AS list_name, unnest(coalesce(list_transform(list_filter(list_transform(string_split(pay_category_ids, ','), lambda e: trim(e)), lambda e: regexp_full_match(e, '[+-]?[0-9]+')), lambda e: TRY_CAST(e AS BIGINT)), [])) AS category_id
FROM user_visit_action

-- Counts per category and kind over all actions.
WITH kinded AS (
    SELECT *,
           CASE WHEN click_category_id <> -1 THEN 'click'
                WHEN len(order_ids) > 0 THEN 'order'
                WHEN len(pay_ids) > 0 THEN 'pay' END AS kind
    FROM (SELECT *, coalesce(list_transform(list_filter(list_transform(string_split(order_category_ids, ','), lambda e: trim(e)), lambda e: regexp_full_match(e, '[+-]?[0-9]+')), lambda e: TRY_CAST(e AS BIGINT)), []) AS order_ids, coalesce(list_transform(list_filter(list_transform(string_split(pay_category_ids, ','), lambda e: trim(e)), lambda e: regexp_full_match(e, '[+-]?[0-9]+')), lambda e: TRY_CAST(e AS BIGINT)), []) AS pay_ids FROM user_visit_action)
),
items AS (
    SELECT click_category_id AS category_id, 'click' AS kind FROM kinded WHERE kind = 'click'
    UNION ALL SELECT unnest(order_ids) AS category_id, 'order' AS kind FROM kinded WHERE kind = 'order'
    UNION ALL SELECT unnest(pay_ids) AS category_id, 'pay' AS kind FROM kinded WHERE kind = 'pay'
)
SELECT category_id, kind AS action_kind, CAST(count(*) AS BIGINT) AS action_count
FROM items GROUP BY category_id, kind

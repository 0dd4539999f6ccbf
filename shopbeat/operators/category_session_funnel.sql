-- Distinct sessions that clicked, ordered, paid, and clicked and paid, per category.
WITH kinded AS (
    SELECT *,
           CASE WHEN click_category_id <> -1 THEN 'click'
                WHEN len(order_ids) > 0 THEN 'order'
                WHEN len(pay_ids) > 0 THEN 'pay' END AS kind
    FROM (SELECT *, coalesce(list_transform(list_filter(list_transform(string_split(order_category_ids, ','), lambda e: trim(e)), lambda e: regexp_full_match(e, '[+-]?[0-9]+')), lambda e: TRY_CAST(e AS BIGINT)), []) AS order_ids, coalesce(list_transform(list_filter(list_transform(string_split(pay_category_ids, ','), lambda e: trim(e)), lambda e: regexp_full_match(e, '[+-]?[0-9]+')), lambda e: TRY_CAST(e AS BIGINT)), []) AS pay_ids FROM user_visit_action)
),
items AS (
    SELECT click_category_id AS category_id, 'click' AS kind, session_id FROM kinded WHERE kind = 'click'
    UNION ALL SELECT unnest(order_ids) AS category_id, 'order' AS kind, session_id FROM kinded WHERE kind = 'order'
    UNION ALL SELECT unnest(pay_ids) AS category_id, 'pay' AS kind, session_id FROM kinded WHERE kind = 'pay'
)
SELECT category_id,
       CAST(count(DISTINCT session_id) FILTER (WHERE kind = 'click') AS BIGINT) AS clicked_sessions,
       CAST(count(DISTINCT session_id) FILTER (WHERE kind = 'order') AS BIGINT) AS ordered_sessions,
       CAST(count(DISTINCT session_id) FILTER (WHERE kind = 'pay') AS BIGINT) AS paid_sessions,
       CAST((SELECT count(*) FROM (
            SELECT session_id FROM items i2 WHERE i2.category_id = items.category_id AND kind = 'click'
            INTERSECT
            SELECT session_id FROM items i3 WHERE i3.category_id = items.category_id AND kind = 'pay')) AS BIGINT)
         AS click_pay_sessions
FROM items GROUP BY category_id

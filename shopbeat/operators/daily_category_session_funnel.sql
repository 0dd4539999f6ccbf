-- Per load day and category: sessions that clicked, ordered, paid, and clicked and paid.
WITH dated AS (
    SELECT * REPLACE (TRY_CAST(date AS DATE) AS date) FROM user_visit_action WHERE (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL)
),
kinded AS (
    SELECT *,
           CASE WHEN click_category_id <> -1 THEN 'click'
                WHEN len(order_ids) > 0 THEN 'order'
                WHEN len(pay_ids) > 0 THEN 'pay' END AS kind
    FROM (SELECT *, coalesce(list_transform(list_filter(list_transform(string_split(order_category_ids, ','), lambda e: trim(e)), lambda e: regexp_full_match(e, '[+-]?[0-9]+')), lambda e: TRY_CAST(e AS BIGINT)), []) AS order_ids, coalesce(list_transform(list_filter(list_transform(string_split(pay_category_ids, ','), lambda e: trim(e)), lambda e: regexp_full_match(e, '[+-]?[0-9]+')), lambda e: TRY_CAST(e AS BIGINT)), []) AS pay_ids FROM dated)
),
items AS (
    SELECT click_category_id AS category_id, 'click' AS kind, date, session_id FROM kinded WHERE kind = 'click'
    UNION ALL SELECT unnest(order_ids) AS category_id, 'order' AS kind, date, session_id FROM kinded WHERE kind = 'order'
    UNION ALL SELECT unnest(pay_ids) AS category_id, 'pay' AS kind, date, session_id FROM kinded WHERE kind = 'pay'
),
flags AS (
    SELECT date, category_id, session_id,
           max(CASE WHEN kind = 'click' THEN 1 ELSE 0 END) AS c,
           max(CASE WHEN kind = 'order' THEN 1 ELSE 0 END) AS o,
           max(CASE WHEN kind = 'pay' THEN 1 ELSE 0 END) AS p
    FROM items GROUP BY date, category_id, session_id
)
SELECT date, category_id,
       CAST(sum(c) AS BIGINT) AS clicked_sessions, CAST(sum(o) AS BIGINT) AS ordered_sessions,
       CAST(sum(p) AS BIGINT) AS paid_sessions, CAST(sum(c * p) AS BIGINT) AS click_pay_sessions
FROM flags GROUP BY date, category_id

-- Category counts per load day.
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
    SELECT click_category_id AS category_id, 'click' AS kind, date FROM kinded WHERE kind = 'click'
    UNION ALL SELECT unnest(order_ids) AS category_id, 'order' AS kind, date FROM kinded WHERE kind = 'order'
    UNION ALL SELECT unnest(pay_ids) AS category_id, 'pay' AS kind, date FROM kinded WHERE kind = 'pay'
)
SELECT date, category_id, CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_count,
       CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_count,
       CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pay_count
FROM items GROUP BY date, category_id

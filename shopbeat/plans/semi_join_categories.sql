-- Kept actions that clicked one of the 10 top categories.
WITH kept AS (
    SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id
    FROM user_visit_action
    WHERE (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL)
      AND TRY_CAST(date AS DATE) > DATE '2018-11-01' AND TRY_CAST(date AS DATE) < DATE '2019-12-28'
      AND user_id IN (SELECT user_id FROM user_info WHERE age > 20 AND age < 50)
),
kinded AS (
    SELECT *,
           CASE WHEN click_category_id <> -1 THEN 'click'
                WHEN len(order_ids) > 0 THEN 'order'
                WHEN len(pay_ids) > 0 THEN 'pay' END AS kind
    FROM (SELECT *, coalesce(list_transform(list_filter(list_transform(string_split(order_category_ids, ','), lambda e: trim(e)), lambda e: regexp_full_match(e, '[+-]?[0-9]+')), lambda e: TRY_CAST(e AS BIGINT)), []) AS order_ids, coalesce(list_transform(list_filter(list_transform(string_split(pay_category_ids, ','), lambda e: trim(e)), lambda e: regexp_full_match(e, '[+-]?[0-9]+')), lambda e: TRY_CAST(e AS BIGINT)), []) AS pay_ids FROM kept)
),
items AS (
    SELECT click_category_id AS category_id, 'click' AS kind FROM kinded WHERE kind = 'click'
    UNION ALL SELECT unnest(order_ids) AS category_id, 'order' AS kind FROM kinded WHERE kind = 'order'
    UNION ALL SELECT unnest(pay_ids) AS category_id, 'pay' AS kind FROM kinded WHERE kind = 'pay'
),
counts AS (
    SELECT category_id, CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_count,
       CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_count,
       CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pay_count
    FROM items GROUP BY category_id
),
top AS (
    SELECT category_id FROM counts
    ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10
)
SELECT * FROM kept WHERE click_category_id IN (SELECT category_id FROM top)

-- Sessions, one-action visits, paying sessions and the median visit length per day of a session's first action.
WITH kinded AS (
    SELECT *,
           CASE WHEN click_category_id <> -1 THEN 'click'
                WHEN len(order_ids) > 0 THEN 'order'
                WHEN len(pay_ids) > 0 THEN 'pay' END AS kind
    FROM (SELECT *, coalesce(list_transform(list_filter(list_transform(string_split(order_category_ids, ','), lambda e: trim(e)), lambda e: regexp_full_match(e, '[+-]?[0-9]+')), lambda e: TRY_CAST(e AS BIGINT)), []) AS order_ids, coalesce(list_transform(list_filter(list_transform(string_split(pay_category_ids, ','), lambda e: trim(e)), lambda e: regexp_full_match(e, '[+-]?[0-9]+')), lambda e: TRY_CAST(e AS BIGINT)), []) AS pay_ids FROM user_visit_action)
),
actions AS (
    SELECT DISTINCT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id, kind
    FROM kinded
    WHERE regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(action_time AS TIMESTAMP) IS NOT NULL
),
sessions AS (
    SELECT session_id, min(CAST(action_time AS TIMESTAMP)) AS first, max(CAST(action_time AS TIMESTAMP)) AS last,
           count(*) AS n, count(*) FILTER (kind = 'pay') AS payments
    FROM actions GROUP BY session_id
)
SELECT CAST(first AS DATE) AS date, count(*) AS session_count, count(*) FILTER (n = 1) AS bounce_count,
       count(*) FILTER (payments > 0) AS paid_sessions, median(epoch(last) - epoch(first)) AS median_seconds
FROM sessions GROUP BY 1

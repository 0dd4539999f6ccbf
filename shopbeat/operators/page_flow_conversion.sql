-- Single-step conversion along pages 1 to 7, standing conditions.
WITH kept AS (
    SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id
    FROM user_visit_action
    WHERE (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL)
      AND TRY_CAST(date AS DATE) > DATE '2018-11-01' AND TRY_CAST(date AS DATE) < DATE '2019-12-28'
      AND user_id IN (SELECT user_id FROM user_info WHERE age > 20 AND age < 50)
),
timed AS (
    SELECT session_id, action_time, page_id FROM kept WHERE (action_time IS NOT NULL AND regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_STRPTIME(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
),
moves AS (
    SELECT page_id AS from_page, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS to_page
    FROM timed
),
path AS (SELECT CAST(p AS BIGINT) AS from_page, CAST(p + 1 AS BIGINT) AS to_page FROM range(1, 7) t(p)),
counted AS (
    SELECT path.from_page, path.to_page,
           CAST((SELECT count(*) FROM moves m WHERE m.from_page = path.from_page AND m.to_page = path.to_page) AS BIGINT) AS move_count,
           CAST((SELECT count(*) FROM moves m WHERE m.from_page = path.from_page) AS BIGINT) AS visit_count
    FROM path
)
SELECT from_page, to_page, move_count, visit_count,
       CASE WHEN visit_count = 0 THEN NULL ELSE move_count / visit_count END AS rate
FROM counted

-- Actions kept by the standing condition document.
WITH kept AS (
    SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id
    FROM user_visit_action
    WHERE (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL)
      AND TRY_CAST(date AS DATE) > DATE '2018-11-01' AND TRY_CAST(date AS DATE) < DATE '2019-12-28'
      AND user_id IN (SELECT user_id FROM user_info WHERE age > 20 AND age < 50)
)
SELECT * FROM kept

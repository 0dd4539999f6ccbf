-- Products ranked 1 to 3 per area, ties kept.
WITH clicks AS (
    SELECT c.area, a.click_product_id AS product_id, c.city_name, a.date
    FROM user_visit_action a JOIN city_info c ON a.city_id = c.city_id
    WHERE a.click_product_id > 0
),
counts AS (SELECT area, product_id, CAST(count(*) AS BIGINT) AS click_count FROM clicks GROUP BY area, product_id),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS INTEGER) AS rank FROM counts)
SELECT area, product_id, click_count, rank FROM ranked WHERE rank <= 3

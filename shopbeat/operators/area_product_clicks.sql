-- Product clicks per area and product.
WITH clicks AS (
    SELECT c.area, a.click_product_id AS product_id, c.city_name, a.date
    FROM user_visit_action a JOIN city_info c ON a.city_id = c.city_id
    WHERE a.click_product_id > 0
)
SELECT area, product_id, CAST(count(*) AS BIGINT) AS click_count FROM clicks GROUP BY area, product_id

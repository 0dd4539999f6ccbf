-- Per area, product and city: clicks, group total and share in tenths of a percent.
WITH clicks AS (
    SELECT c.area, a.click_product_id AS product_id, c.city_name, a.date
    FROM user_visit_action a JOIN city_info c ON a.city_id = c.city_id
    WHERE a.click_product_id > 0
),
per_city AS (SELECT area, product_id, city_name, CAST(count(*) AS BIGINT) AS click_count FROM clicks GROUP BY ALL)
SELECT area, product_id, city_name, click_count,
       CAST(sum(click_count) OVER (PARTITION BY area, product_id) AS BIGINT) AS total_count,
       CAST(floor((2000 * click_count + sum(click_count) OVER (PARTITION BY area, product_id))
                  / (2 * sum(click_count) OVER (PARTITION BY area, product_id))) AS BIGINT) AS share_tenths
FROM per_city

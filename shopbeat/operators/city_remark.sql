-- Per area and product: clicks and the remark on the two leading cities.
WITH clicks AS (
    SELECT c.area, a.click_product_id AS product_id, c.city_name, a.date
    FROM user_visit_action a JOIN city_info c ON a.city_id = c.city_id
    WHERE a.click_product_id > 0
),
per_city AS (SELECT area, product_id, city_name, CAST(count(*) AS BIGINT) AS click_count FROM clicks GROUP BY ALL),
ordered AS (
    SELECT *, sum(click_count) OVER (PARTITION BY area, product_id) AS total,
           count(*) OVER (PARTITION BY area, product_id) AS n_cities,
           row_number() OVER (PARTITION BY area, product_id ORDER BY click_count DESC, city_name) AS pos
    FROM per_city
),
shown AS (
    SELECT *, CAST(floor((2000 * click_count + total) / (2 * total)) AS BIGINT) AS tenths FROM ordered WHERE pos <= 2
),
remarks AS (
    SELECT area, product_id, CAST(max(total) AS BIGINT) AS click_count,
           string_agg(city_name || ':' || CAST(tenths // 10 AS VARCHAR) || '.' || CAST(tenths % 10 AS VARCHAR) || '%', ',' ORDER BY pos)
           || CASE WHEN max(n_cities) > 2
                   THEN ',other:' || CAST((1000 - sum(tenths)) // 10 AS VARCHAR) || '.' || CAST((1000 - sum(tenths)) % 10 AS VARCHAR) || '%'
                   ELSE '' END AS city_remark
    FROM shown GROUP BY area, product_id
)
SELECT area, product_id, click_count, city_remark FROM remarks

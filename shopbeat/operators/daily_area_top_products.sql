-- Products ranked 1 to 3 per load day and area, ties kept.
WITH clicks AS (
    SELECT c.area, a.click_product_id AS product_id, c.city_name, a.date
    FROM user_visit_action a JOIN city_info c ON a.city_id = c.city_id
    WHERE a.click_product_id > 0
),
counts AS (
    SELECT TRY_CAST(date AS DATE) AS date, area, product_id, CAST(count(*) AS BIGINT) AS click_count
    FROM clicks WHERE (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL) GROUP BY ALL
),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY date, area ORDER BY click_count DESC) AS INTEGER) AS rank FROM counts)
SELECT date, area, product_id, click_count, rank FROM ranked WHERE rank <= 3

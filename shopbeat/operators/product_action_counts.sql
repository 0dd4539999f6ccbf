-- Click, order and pay counts per product.
WITH kinded AS (
    SELECT *,
           CASE WHEN click_category_id <> -1 THEN 'click'
                WHEN len(order_ids) > 0 THEN 'order'
                WHEN len(pay_ids) > 0 THEN 'pay' END AS kind
    FROM (SELECT *, coalesce(list_transform(list_filter(list_transform(string_split(order_category_ids, ','), lambda e: trim(e)), lambda e: regexp_full_match(e, '[+-]?[0-9]+')), lambda e: TRY_CAST(e AS BIGINT)), []) AS order_ids, coalesce(list_transform(list_filter(list_transform(string_split(pay_category_ids, ','), lambda e: trim(e)), lambda e: regexp_full_match(e, '[+-]?[0-9]+')), lambda e: TRY_CAST(e AS BIGINT)), []) AS pay_ids FROM user_visit_action)
),
items AS (
    SELECT click_product_id AS product_id, 'click' AS kind FROM kinded WHERE kind = 'click'
    UNION ALL SELECT unnest(coalesce(list_transform(list_filter(list_transform(string_split(order_product_ids, ','), lambda e: trim(e)), lambda e: regexp_full_match(e, '[+-]?[0-9]+')), lambda e: TRY_CAST(e AS BIGINT)), [])) AS product_id, 'order' AS kind FROM kinded WHERE kind = 'order'
    UNION ALL SELECT unnest(coalesce(list_transform(list_filter(list_transform(string_split(pay_product_ids, ','), lambda e: trim(e)), lambda e: regexp_full_match(e, '[+-]?[0-9]+')), lambda e: TRY_CAST(e AS BIGINT)), [])) AS product_id, 'pay' AS kind FROM kinded WHERE kind = 'pay'
)
SELECT product_id, CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_count,
       CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_count,
       CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pay_count
FROM items WHERE product_id > 0 GROUP BY product_id

-- Actions that click, order or pay in category 3, 7 or 12.
SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id FROM user_visit_action
WHERE click_category_id IN (3, 7, 12)
   OR list_has_any(coalesce(list_transform(list_filter(list_transform(string_split(order_category_ids, ','), lambda e: trim(e)), lambda e: regexp_full_match(e, '[+-]?[0-9]+')), lambda e: TRY_CAST(e AS BIGINT)), []), [3, 7, 12])
   OR list_has_any(coalesce(list_transform(list_filter(list_transform(string_split(pay_category_ids, ','), lambda e: trim(e)), lambda e: regexp_full_match(e, '[+-]?[0-9]+')), lambda e: TRY_CAST(e AS BIGINT)), []), [3, 7, 12])

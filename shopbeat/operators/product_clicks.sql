-- Actions that clicked a product.
SELECT * FROM user_visit_action WHERE click_product_id > 0

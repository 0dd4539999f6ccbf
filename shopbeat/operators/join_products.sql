-- Product clicks with the product's name and label.
SELECT a.*, p.product_name, p.extend_info
FROM user_visit_action a JOIN product_info p ON a.click_product_id = p.product_id
WHERE a.click_product_id > 0

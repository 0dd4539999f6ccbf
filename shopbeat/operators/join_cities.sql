-- Actions with their city's name and area.
SELECT a.*, c.city_name, c.area
FROM user_visit_action a JOIN city_info c ON a.city_id = c.city_id

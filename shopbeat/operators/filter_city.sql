-- Actions in the cities named Brisk or Östervik.
SELECT * FROM user_visit_action
WHERE city_id IN (SELECT city_id FROM city_info WHERE city_name IN ('Brisk', 'Östervik'))

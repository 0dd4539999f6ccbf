-- Actions with their user's attributes.
SELECT a.*, u.username, u.name, u.age, u.professional, u.gender
FROM user_visit_action a LEFT JOIN user_info u ON a.user_id = u.user_id

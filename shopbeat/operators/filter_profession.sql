-- Actions of users whose profession is exactly engineer or manager.
SELECT * FROM user_visit_action
WHERE user_id IN (SELECT user_id FROM user_info WHERE professional IN ('engineer', 'manager'))

-- Actions of users of gender F, case and spaces ignored.
SELECT * FROM user_visit_action
WHERE user_id IN (SELECT user_id FROM user_info WHERE upper(trim(gender)) = 'F')

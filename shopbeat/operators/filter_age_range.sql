-- Actions of users aged strictly between 20 and 50.
SELECT * FROM user_visit_action
WHERE user_id IN (SELECT user_id FROM user_info WHERE age > 20 AND age < 50)

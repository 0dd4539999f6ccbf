-- The action table as stored.
SELECT * FROM user_visit_action

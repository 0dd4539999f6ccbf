-- Distinct action rows.
SELECT DISTINCT * FROM user_visit_action

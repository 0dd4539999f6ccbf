-- Every action of the sessions that searched desk lamp or café table.
SELECT * FROM user_visit_action
WHERE session_id IN (
    SELECT session_id FROM user_visit_action
    WHERE lower(trim(search_keyword)) IN ('desk lamp', 'café table'))

-- Direct moves between pages within sessions.
WITH timed AS (
    SELECT session_id, action_time, page_id FROM user_visit_action WHERE (action_time IS NOT NULL AND regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_STRPTIME(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
),
moves AS (
    SELECT page_id AS from_page, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS to_page
    FROM timed
)
SELECT from_page, to_page, CAST(count(*) AS BIGINT) AS move_count
FROM moves WHERE to_page IS NOT NULL GROUP BY from_page, to_page

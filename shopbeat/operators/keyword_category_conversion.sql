-- Per keyword and category: sessions that searched the keyword, and those that clicked the category later.
WITH timed AS (
    SELECT session_id, lower(trim(search_keyword)) AS keyword, click_category_id, CAST(action_time AS TIMESTAMP) AS t
    FROM user_visit_action
    WHERE regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(action_time AS TIMESTAMP) IS NOT NULL
),
searches AS (SELECT session_id, keyword, t FROM timed WHERE keyword <> ''),
sizes AS (SELECT keyword, count(DISTINCT session_id) AS search_sessions FROM searches GROUP BY keyword)
SELECT s.keyword, c.click_category_id AS category_id, search_sessions,
       count(DISTINCT s.session_id) AS clicked_sessions, count(DISTINCT s.session_id) / search_sessions AS rate
FROM searches s JOIN timed c ON c.session_id = s.session_id AND c.click_category_id <> -1 AND c.t > s.t
JOIN sizes ON sizes.keyword = s.keyword
GROUP BY s.keyword, c.click_category_id, search_sessions

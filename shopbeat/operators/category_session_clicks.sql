-- Click rows per category and session.
SELECT click_category_id AS category_id, session_id, CAST(count(*) AS BIGINT) AS click_count
FROM user_visit_action WHERE click_category_id <> -1
GROUP BY click_category_id, session_id

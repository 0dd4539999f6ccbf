-- Of the users first seen on each day, how many return after each number of days.
WITH days AS (
    SELECT DISTINCT user_id, TRY_CAST(date AS DATE) AS day FROM user_visit_action
    WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
),
firsts AS (SELECT user_id, min(day) AS cohort_date FROM days GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_users FROM firsts GROUP BY cohort_date)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS days_since, cohort_users, count(*) AS active_users,
       count(*) / cohort_users AS rate
FROM days JOIN firsts USING (user_id) JOIN sizes USING (cohort_date)
GROUP BY cohort_date, day, cohort_users

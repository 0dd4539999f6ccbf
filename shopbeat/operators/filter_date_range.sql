-- Actions loaded strictly between 2018-11-01 and 2019-12-28.
SELECT * FROM user_visit_action
WHERE (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL)
  AND TRY_CAST(date AS DATE) > DATE '2018-11-01' AND TRY_CAST(date AS DATE) < DATE '2019-12-28'

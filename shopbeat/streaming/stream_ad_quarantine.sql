-- Every log row with a bad line, with the reason.
WITH parsed AS (SELECT *, string_split(line, ' ') AS f FROM ads_log)
SELECT line, topic_part, log_offset, received_at,
       CASE WHEN line IS NULL OR line = '' THEN 'empty_line'
            WHEN len(f) < 5 THEN 'too_few_fields'
            ELSE 'bad_number' END AS reason
FROM parsed
WHERE line IS NULL OR line = '' OR len(f) < 5
   OR NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[4], '[+-]?[0-9]+') AND regexp_full_match(f[5], '[+-]?[0-9]+')
          AND abs(TRY_CAST(f[1] AS BIGINT)) <= 9223372036854775)

-- Every log row with its typed fields and bad-line flag.
WITH parsed AS (SELECT *, string_split(line, ' ') AS f FROM ads_log),
flagged AS (
    SELECT *, NOT (line IS NOT NULL AND len(f) >= 5
      AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[4], '[+-]?[0-9]+') AND regexp_full_match(f[5], '[+-]?[0-9]+')
      AND abs(TRY_CAST(f[1] AS BIGINT)) <= 9223372036854775) AS is_bad
    FROM parsed
)
SELECT topic_part, log_offset, is_bad,
       CASE WHEN NOT is_bad THEN epoch_ms(CAST(f[1] AS BIGINT)) END AS event_time,
       CASE WHEN NOT is_bad THEN f[2] END AS area,
       CASE WHEN NOT is_bad THEN f[3] END AS city,
       CASE WHEN NOT is_bad THEN CAST(f[4] AS BIGINT) END AS user_id,
       CASE WHEN NOT is_bad THEN CAST(f[5] AS BIGINT) END AS ad_id
FROM flagged

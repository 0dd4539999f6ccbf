-- Every log row with a valid line, parsed; copies included.
WITH parsed AS (SELECT *, string_split(line, ' ') AS f FROM ads_log)
SELECT topic_part, log_offset, epoch_ms(CAST(f[1] AS BIGINT)) AS event_time, f[2] AS area, f[3] AS city,
       CAST(f[4] AS BIGINT) AS user_id, CAST(f[5] AS BIGINT) AS ad_id
FROM parsed WHERE line IS NOT NULL AND len(f) >= 5
      AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[4], '[+-]?[0-9]+') AND regexp_full_match(f[5], '[+-]?[0-9]+')
      AND abs(TRY_CAST(f[1] AS BIGINT)) <= 9223372036854775

-- Per ad: its clicks, and the payments of users who clicked it last within the 24 hours before.
WITH kinded AS (
    SELECT *,
           CASE WHEN click_category_id <> -1 THEN 'click'
                WHEN len(order_ids) > 0 THEN 'order'
                WHEN len(pay_ids) > 0 THEN 'pay' END AS kind
    FROM (SELECT *, coalesce(list_transform(list_filter(list_transform(string_split(order_category_ids, ','), lambda e: trim(e)), lambda e: regexp_full_match(e, '[+-]?[0-9]+')), lambda e: TRY_CAST(e AS BIGINT)), []) AS order_ids, coalesce(list_transform(list_filter(list_transform(string_split(pay_category_ids, ','), lambda e: trim(e)), lambda e: regexp_full_match(e, '[+-]?[0-9]+')), lambda e: TRY_CAST(e AS BIGINT)), []) AS pay_ids FROM user_visit_action)
),
records AS (
    SELECT DISTINCT ON (topic_part, log_offset) topic_part, log_offset, line, received_at
    FROM ads_log
),
parsed AS (
    SELECT *, string_split(line, ' ') AS f FROM records
),
clicks AS (
    SELECT topic_part, log_offset, received_at,
           CAST(f[1] AS BIGINT) AS millis, epoch_ms(CAST(f[1] AS BIGINT)) AS event_time,
           CAST(epoch_ms(CAST(f[1] AS BIGINT)) AS DATE) AS date,
           f[2] AS area, f[3] AS city, CAST(f[4] AS BIGINT) AS user_id, CAST(f[5] AS BIGINT) AS ad_id
    FROM parsed
    WHERE line IS NOT NULL AND len(f) >= 5
      AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[4], '[+-]?[0-9]+') AND regexp_full_match(f[5], '[+-]?[0-9]+')
      AND abs(TRY_CAST(f[1] AS BIGINT)) <= 9223372036854775
),
payments AS (
    SELECT row_number() OVER () AS payment, user_id, epoch_ms(CAST(action_time AS TIMESTAMP)) AS paid
    FROM kinded
    WHERE kind = 'pay' AND regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(action_time AS TIMESTAMP) IS NOT NULL
),
credited AS (
    SELECT payment, arg_min(ad_id, (paid - millis, ad_id)) AS ad_id
    FROM payments p JOIN clicks c ON c.user_id = p.user_id AND paid - millis BETWEEN 0 AND 86400000
    GROUP BY payment
)
SELECT ad_id, (SELECT count(*) FROM clicks c WHERE c.ad_id = a.ad_id) AS click_count,
       (SELECT count(*) FROM credited c WHERE c.ad_id = a.ad_id) AS payment_count
FROM (SELECT DISTINCT ad_id FROM clicks) a

-- Each topic record once.
SELECT DISTINCT ON (topic_part, log_offset) line, topic_part, log_offset, received_at FROM ads_log

-- Every topic record as read.
SELECT line, topic_part, log_offset, received_at FROM ads_log

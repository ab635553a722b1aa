SELECT topic, count(*) AS row_count, max(timestamp) AS newest_timestamp, TIMESTAMPTZ '2025-03-31 00:00:00+00' AS as_of,
       floor((epoch_us(as_of) - epoch_us(newest_timestamp)) / 1000)::BIGINT AS age_ms
FROM every_message
GROUP BY topic

SELECT trigger_mode, topic, kafka_date, count(*) AS row_count,
       sum(coalesce(octet_length(value), 0))::BIGINT AS value_bytes
FROM decoded_messages, unnest(['interval', 'availablenow']) AS modes(trigger_mode)
GROUP BY ALL

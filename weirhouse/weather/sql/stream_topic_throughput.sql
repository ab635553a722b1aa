SELECT topic, to_timestamp((epoch_us(arrived_at) // 900000000 - steps_back) * 900) AS window_start,
       count(*) AS row_count, sum(coalesce(octet_length(value), 0))::BIGINT AS value_bytes,
       count(*) - count(value) AS null_values,
       count(*) FILTER (arrived_at > timestamp + INTERVAL 10 MINUTE) AS delayed_rows
FROM weather_messages, range(4) AS steps(steps_back)
GROUP BY ALL

SELECT kafka_topic, kafka_partition, kafka_offset, kafka_timestamp, info, temperature,
       (max(epoch_us(kafka_timestamp)) OVER () - epoch_us(kafka_timestamp)) // 1000000 AS age_seconds
FROM weather_history
WHERE location = 'Varnowick'
QUALIFY age_seconds < 3600

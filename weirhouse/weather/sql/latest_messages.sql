SELECT * FROM weather_history
ORDER BY kafka_timestamp DESC, kafka_offset DESC, kafka_partition DESC, kafka_topic DESC, load_time DESC
LIMIT 10

SELECT kafka_topic, kafka_partition, kafka_offset, kafka_date, location, temperature, humidity, wind
FROM weather_history
UNION ALL
SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, kafka_date, location, temperature, humidity, wind
FROM parsed_readings
ANTI JOIN (FROM weather_history WHERE kafka_date >= '2025-03-03') USING (kafka_topic, kafka_partition, kafka_offset)

SELECT kafka_topic, kafka_partition, kafka_offset, kafka_date, location, temperature, humidity, wind
FROM weather_history WHERE kafka_date NOT IN ('2025-03-03', '2025-03-04')
UNION ALL
SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, kafka_date, location, temperature, humidity, wind
FROM parsed_readings WHERE kafka_date IN ('2025-03-03', '2025-03-04')

SELECT kafka_topic, kafka_partition, kafka_offset, count(*) AS copies, count(DISTINCT load_time) AS loads,
       min(load_time) AS first_load, max(load_time) AS last_load
FROM weather_history
GROUP BY ALL
HAVING count(*) > 1

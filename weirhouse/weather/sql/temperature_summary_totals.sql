SELECT CASE grouping(kafka_topic, location, kafka_date) WHEN 0 THEN 'day' WHEN 1 THEN 'location' WHEN 3 THEN 'topic'
            ELSE 'all' END AS level,
       kafka_topic, location, kafka_date, count(*) AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(temperature) AS mean_temperature
FROM numeric_history
WHERE temperature IS NOT NULL
GROUP BY ROLLUP (kafka_topic, location, kafka_date)
HAVING count(*) > 0

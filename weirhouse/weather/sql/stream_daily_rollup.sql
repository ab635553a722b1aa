SELECT location, kafka_date, count(*) AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(temperature) AS mean_temperature
FROM numeric_readings
WHERE location IS NOT NULL AND temperature IS NOT NULL
GROUP BY ALL

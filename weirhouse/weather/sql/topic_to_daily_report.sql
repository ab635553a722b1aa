SELECT location, kafka_date, count(DISTINCT (topic, partition, "offset")) AS messages,
       max(temperature) AS temperature, max(precipitation) AS precipitation,
       max(humidity) AS humidity, max(wind) AS wind
FROM numeric_readings
WHERE location IS NOT NULL
GROUP BY ALL

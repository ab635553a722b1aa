SELECT location, to_timestamp(epoch_us(kafka_timestamp) // 3600000000 * 3600) AS hour_start,
       count(*) AS readings, avg(temperature) AS temperature
FROM numeric_history
WHERE location IS NOT NULL AND temperature IS NOT NULL
GROUP BY ALL

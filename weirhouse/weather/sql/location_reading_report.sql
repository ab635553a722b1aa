SELECT kafka_timestamp, max(temperature) AS temperature, max(precipitation) AS precipitation,
       max(humidity) AS humidity, max(wind) AS wind
FROM numeric_history
WHERE location = 'Varnowick'
GROUP BY ALL

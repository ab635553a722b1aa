SELECT location, avg(temperature) AS mean_temperature, avg(humidity) AS mean_humidity, avg(wind) AS mean_wind
FROM numeric_history
WHERE location IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL AND wind IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 10

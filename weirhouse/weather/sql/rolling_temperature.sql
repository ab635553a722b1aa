WITH points AS (
    SELECT location, kafka_timestamp, max(temperature) AS temperature
    FROM numeric_history
    WHERE location IS NOT NULL AND temperature IS NOT NULL
    GROUP BY ALL
)
SELECT *, temperature - lag(temperature) OVER (PARTITION BY location ORDER BY kafka_timestamp) AS temperature_change,
       count(*) OVER last_day AS points_24h, avg(temperature) OVER last_day AS mean_24h,
       max(temperature) OVER last_day AS max_24h
FROM points
WINDOW last_day AS (PARTITION BY location ORDER BY epoch_us(kafka_timestamp) RANGE 86400000000 PRECEDING)

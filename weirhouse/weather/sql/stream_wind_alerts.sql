SELECT *
FROM (
    SELECT DISTINCT topic, partition, "offset", arrived_at, location, if(wind >= 25, 'raised', 'cleared') AS event, wind
    FROM numeric_readings
    WHERE location IS NOT NULL AND (wind >= 25 OR wind <= 15)
)
QUALIFY event != lag(event, 1, 'cleared') OVER (PARTITION BY location ORDER BY arrived_at, topic, "partition", "offset")

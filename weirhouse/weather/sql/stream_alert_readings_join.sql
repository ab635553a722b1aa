WITH warnings AS (
    SELECT DISTINCT topic, partition, "offset", key, arrived_at
    FROM parsed_forecasts
    WHERE list_contains([alert.kind FOR alert IN alerts], 'wind')
),
winds AS (SELECT DISTINCT topic, partition, "offset", key, arrived_at, wind FROM numeric_readings)
SELECT w.topic, w.partition, w."offset", count(r.topic) AS readings, max(r.wind) AS max_wind
FROM warnings AS w
LEFT JOIN winds AS r ON r.key = w.key AND r.arrived_at >= w.arrived_at AND r.arrived_at < w.arrived_at + INTERVAL 1 HOUR
GROUP BY ALL

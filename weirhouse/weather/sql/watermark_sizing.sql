WITH measured AS (
    SELECT topic, partition,
           (max(micros) OVER (PARTITION BY topic, "partition" ORDER BY "offset") - micros) // 1000 AS lateness
    FROM (SELECT DISTINCT topic, partition, "offset", epoch_us(timestamp) AS micros FROM weather_messages)
)
SELECT topic, partition, count(*) AS messages, count(*) FILTER (lateness > 0) AS out_of_order,
       count(*) FILTER (lateness > 3600000) AS over_hour, count(*) FILTER (lateness > 24 * 3600000) AS over_day,
       count(*) FILTER (lateness > 72 * 3600000) AS over_three_days, max(lateness) AS max_lateness_ms
FROM measured
GROUP BY ALL

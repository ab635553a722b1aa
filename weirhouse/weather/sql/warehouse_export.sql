SELECT "load", kafka_topic, kafka_date, count(*) AS row_count,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM parsed_readings, unnest(['standard', 'custom']) AS loads("load")
WHERE "load" = 'standard' OR location IS NOT NULL
GROUP BY ALL

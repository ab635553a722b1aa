SELECT topic, partition, lag("offset") OVER in_order + 1 AS gap_start, "offset" - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing,
       lag(timestamp) OVER in_order AS before_timestamp, timestamp AS after_timestamp
FROM (SELECT DISTINCT topic, partition, "offset", timestamp FROM weather_messages)
WINDOW in_order AS (PARTITION BY topic, "partition" ORDER BY "offset")
QUALIFY missing > 0

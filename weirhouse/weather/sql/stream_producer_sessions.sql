WITH marked AS (
    SELECT key, arrived_at,
           arrived_at <= lag(arrived_at) OVER (PARTITION BY key ORDER BY arrived_at) + INTERVAL 60 MINUTE AS continues
    FROM weather_messages
    WHERE key IS NOT NULL
),
numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY key ORDER BY arrived_at) AS stretch FROM marked
)
SELECT hex(key) AS key_hex, min(arrived_at) AS session_start, max(arrived_at) AS session_end, count(*) AS row_count
FROM numbered
GROUP BY key, stretch

WITH points AS (
    SELECT location, kafka_timestamp, min(lower(trim(info, ' '))) AS condition
    FROM weather_history
    WHERE location IS NOT NULL AND trim(info, ' ') != ''
    GROUP BY ALL
),
marked AS (
    SELECT *, condition = lag(condition) OVER in_order
              AND kafka_timestamp <= lag(kafka_timestamp) OVER in_order + INTERVAL 2 HOUR AS continues
    FROM points
    WINDOW in_order AS (PARTITION BY location ORDER BY kafka_timestamp)
),
numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY location ORDER BY kafka_timestamp) AS spell FROM marked
)
SELECT location, condition, min(kafka_timestamp) AS spell_start, max(kafka_timestamp) AS spell_end, count(*) AS points
FROM numbered
GROUP BY location, condition, spell

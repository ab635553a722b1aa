WITH peaks AS (
    SELECT kafka_date, location, temperature AS max_temperature, kafka_timestamp AS peak_time
    FROM numeric_history
    WHERE location IS NOT NULL AND temperature IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kafka_date, location ORDER BY temperature DESC, kafka_timestamp) = 1
)
SELECT kafka_date,
       row_number() OVER (PARTITION BY kafka_date ORDER BY max_temperature DESC, peak_time, location)::INT AS place,
       location, max_temperature, peak_time
FROM peaks
QUALIFY place <= 5

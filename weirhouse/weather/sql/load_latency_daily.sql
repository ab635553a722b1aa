WITH days AS (
    SELECT kafka_topic, (load_time AT TIME ZONE 'UTC')::DATE AS load_date, count(*) AS row_count,
           list_sort(list(floor((epoch_us(load_time) - epoch_us(kafka_timestamp)) / 1000)::BIGINT)) AS latencies
    FROM weather_history
    GROUP BY ALL
)
SELECT kafka_topic, load_date, row_count,
       latencies[(row_count + 1) // 2] AS median_ms, latencies[(95 * row_count + 99) // 100] AS p95_ms,
       latencies[-1] AS max_ms, len([latency FOR latency IN latencies IF latency > 600000]) AS over_target
FROM days

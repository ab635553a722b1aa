SELECT kafka_date,
       count(*) FILTER (kafka_date >= '2025-03-10' OR arrived_at >= '2025-03-17 00:00:00+00') AS bronze_rows,
       count(*) AS silver_rows
FROM decoded_messages
GROUP BY ALL

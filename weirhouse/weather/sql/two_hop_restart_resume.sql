SELECT if(arrived_at < '2025-03-17 00:00:00+00', 1, 2) AS run_no, topic, partition,
       count(*) AS row_count, min("offset") AS first_offset, max("offset") AS last_offset
FROM weather_messages
GROUP BY ALL

SELECT batch_week, topic, partition, count(*) AS input_rows,
       max(max("offset")) OVER (PARTITION BY topic, "partition" ORDER BY batch_week) + 1 AS end_offset
FROM decoded_messages
GROUP BY batch_week, topic, partition

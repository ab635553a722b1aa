SELECT topic, partition, topic || '-lakehouse-ingestion-worker' AS consumer_group,
       min("offset") AS first_offset, max("offset") + 1 AS end_offset, count(*) AS row_count
FROM every_message
GROUP BY ALL

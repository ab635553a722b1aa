WITH streams AS (
    SELECT DISTINCT kafka_topic, target, bronze_checkpoint FROM bronze_sheet
    WHERE group_id = '1' AND (kafka_topic || region || target || bronze_checkpoint) IS NOT NULL
)
SELECT topic, partition, topic || '-lakehouse-ingestion-worker' AS consumer_group,
       max("offset") + 1 AS committed_offset, count(*) AS landed_rows, max("offset") AS last_landed_offset
FROM every_message JOIN streams ON topic = kafka_topic
GROUP BY ALL

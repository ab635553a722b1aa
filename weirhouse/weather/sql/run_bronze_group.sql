WITH streams AS (
    SELECT DISTINCT * FROM bronze_sheet
    WHERE group_id = '1' AND (kafka_topic || region || target || bronze_checkpoint) IS NOT NULL
),
landed AS (
    SELECT target, topic, timestamp
    FROM (SELECT DISTINCT target, kafka_topic, bronze_checkpoint FROM streams) JOIN every_message ON topic = kafka_topic
)
SELECT pipeline_id, kafka_topic || '_' || region || '_stream' AS stream_name, target, counted.*
FROM streams, LATERAL (
    SELECT count(*) FILTER (topic = kafka_topic) AS topic_rows,
           count(DISTINCT (timestamp AT TIME ZONE 'UTC')::DATE) FILTER (topic = kafka_topic) AS topic_days,
           count(*) AS table_rows
    FROM landed WHERE landed.target = streams.target
) AS counted

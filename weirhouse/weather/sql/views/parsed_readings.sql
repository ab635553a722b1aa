-- Reading messages with their seven fields as text, and their lineage under the names that silver uses.
SELECT *, topic AS kafka_topic, partition AS kafka_partition, "offset" AS kafka_offset, timestamp AS kafka_timestamp,
       document ->> '$.data.location' AS location,
       document ->> '$.data.time' AS time,
       document ->> '$.data.info' AS info,
       document ->> '$.data.temperature' AS temperature,
       document ->> '$.data.precipitation' AS precipitation,
       document ->> '$.data.humidiy' AS humidity,
       document ->> '$.data.wind' AS wind
FROM decoded_messages

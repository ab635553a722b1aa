-- Sends the warehouse only the messages that name a location, with that name in a column of its own.
SELECT *
FROM (
    SELECT kafka_topic, kafka_partition, kafka_offset, kafka_timestamp, kafka_date, payload,
           get_json_object(payload, '$.data.location') AS location
    FROM @temp_table
)
WHERE location IS NOT NULL

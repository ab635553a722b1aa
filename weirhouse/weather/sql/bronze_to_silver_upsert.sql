SELECT location, time, info, temperature, precipitation, humidity, wind,
       kafka_topic, kafka_partition, kafka_offset, kafka_timestamp
FROM parsed_readings
WHERE location IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location ORDER BY timestamp DESC, batch_week DESC, "offset" DESC, "partition" DESC, topic DESC
) = 1

SELECT concat_ws('-', topic, partition, "offset", timestamp AT TIME ZONE 'UTC') AS message_key,
       kafka_topic, kafka_partition, kafka_offset, kafka_timestamp, kafka_date,
       location, time, info, temperature, precipitation, humidity, wind
FROM parsed_readings

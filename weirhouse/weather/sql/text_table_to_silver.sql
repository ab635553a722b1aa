SELECT location, time, info, temperature, precipitation, humidity, wind,
       kafka_topic, kafka_partition, kafka_offset, kafka_timestamp, kafka_date
FROM parsed_readings

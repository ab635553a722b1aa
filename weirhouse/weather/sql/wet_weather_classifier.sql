SELECT kafka_topic, kafka_partition, kafka_offset, regexp_matches(lower(info), 'rain|snow') AS is_wet
FROM numeric_history
WHERE list_count([temperature, precipitation, humidity, wind]) = 4 AND kafka_timestamp >= '2025-02-24 00:00:00+00'

SELECT hex(key) AS key_hex, topic, partition, "offset", timestamp, timestampType, md5(value) AS value_md5,
       len(headers)::INT AS header_count, kafka_date
FROM decoded_messages
WHERE topic = 'sky_north_test_v2'

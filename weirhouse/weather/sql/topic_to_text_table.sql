SELECT hex(key) AS key_hex, topic, partition, "offset", timestamp, timestampType, payload
FROM decoded_messages
WHERE topic = 'sky_south_test_v2'

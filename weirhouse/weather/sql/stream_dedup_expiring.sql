SELECT DISTINCT topic, hex(key) AS key_hex, timestamp, md5(value) AS value_md5 FROM weather_messages

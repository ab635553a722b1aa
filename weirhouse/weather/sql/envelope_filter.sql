SELECT topic, partition, "offset", kafka_date, payload
FROM decoded_messages
WHERE key IS NOT NULL AND timestampType = 0 AND kafka_date BETWEEN '2025-03-10' AND '2025-03-23'
  AND list_bool_or([header.key = 'content-type' AND header.value = 'application/json'::BLOB FOR header IN headers])

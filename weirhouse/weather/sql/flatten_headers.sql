SELECT topic, partition, "offset", header_pos, entry.key AS header_key,
       coalesce(TRY(decode(entry.value)), regexp_replace(
           array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(entry.value), '..')], ''),
           '[^\x00-\x7f]', chr(65533), 'g'
       )) AS header_value
FROM (SELECT *, unnest(headers) AS entry, generate_subscripts(headers, 1)::INT - 1 AS header_pos FROM weather_messages)

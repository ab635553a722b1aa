SELECT topic, partition, "offset",
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN octet_length(value) = 0 THEN 'empty_value'
            WHEN document IS NULL THEN 'not_json'
            WHEN json_type(document, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'wrong_shape'
            WHEN coalesce(trim(location, ' '), '') = '' THEN 'no_location'
            ELSE 'ok' END AS verdict
FROM parsed_readings

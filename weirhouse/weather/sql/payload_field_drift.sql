WITH members AS (
    SELECT topic, arrived_at, unnest(json_keys(document, '$.data')) AS field_name,
           unnest(json_type(document, '$.data.*')) AS kind
    FROM decoded_messages
    WHERE json_type(document, '$.data') = 'OBJECT'
)
SELECT topic, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS row_count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
       field_name IN ('location', 'time', 'info', 'temperature', 'precipitation', 'humidiy', 'wind') AS in_schema
FROM members
GROUP BY ALL

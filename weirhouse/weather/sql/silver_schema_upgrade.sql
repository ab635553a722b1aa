SELECT topic, partition, "offset", location,
       coalesce(humidity, CASE WHEN is_later THEN document ->> '$.data.humidity' END) AS humidity,
       CASE WHEN is_later AND json_type(document, '$.data.pressure') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(document ->> '$.data.pressure' AS INT) END AS pressure,
       CASE WHEN is_later AND json_type(document, '$.data.sensor.ok') = 'BOOLEAN'
            THEN (document ->> '$.data.sensor.ok') = 'true' END AS sensor_ok
FROM (SELECT *, arrived_at >= TIMESTAMPTZ '2025-03-17 00:00:00+00' AS is_later FROM parsed_readings)

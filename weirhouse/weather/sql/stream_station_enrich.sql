WITH chosen AS (
    SELECT lower(trim(replace(location, '+', ' '), ' ')) AS place, station_id, area, elevation_m
    FROM stations
    WHERE status = 'active' AND place != ''
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY station_id) = 1
)
SELECT topic, partition, "offset", location, station_id, area, elevation_m
FROM parsed_readings LEFT JOIN chosen ON place = lower(trim(replace(location, '+', ' '), ' '))

SELECT change_id, op, station_id, location, area, status, elevation_m, relay_id, revision, changed_at, arrived_at
FROM station_changes
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY revision DESC, changed_at NULLS FIRST, change_id DESC) = 1

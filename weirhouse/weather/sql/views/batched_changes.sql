-- Station changes with the number of their weekly batch, from 1, and the station's new row as a struct.
SELECT *, dense_rank() OVER (ORDER BY date_trunc('week', arrived_at AT TIME ZONE 'UTC')) AS batch,
       struct_pack(station_id, location, area, status, elevation_m, relay_id, revision, changed_at) AS station
FROM station_changes

-- Appends a change as a further row if its revision is higher than any that the station has.
INSERT INTO @silver_table
SELECT station_id, location, area, status, elevation_m, relay_id, revision, changed_at
FROM @temp_table AS incoming
WHERE revision IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM @silver_table AS stored
    WHERE stored.station_id = incoming.station_id AND stored.revision >= incoming.revision
)

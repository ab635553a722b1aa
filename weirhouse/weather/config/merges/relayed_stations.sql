-- Accepts a change only if the station is a gateway or sends through an active station.
MERGE INTO @silver_table AS stored
USING @temp_table AS incoming
ON incoming.station_id = stored.station_id
WHEN MATCHED AND (
    incoming.relay_id IS NULL OR incoming.relay_id IN (SELECT station_id FROM @silver_table WHERE status = 'active')
) THEN UPDATE SET *
WHEN NOT MATCHED AND (
    incoming.relay_id IS NULL OR incoming.relay_id IN (SELECT station_id FROM @silver_table WHERE status = 'active')
) THEN INSERT *

-- Applies upserts and deletes, unless the stored station has a higher revision.
MERGE INTO @silver_table AS stored
USING @temp_table AS incoming
ON incoming.station_id = stored.station_id
WHEN MATCHED AND incoming.revision >= stored.revision AND lower(incoming.op) = 'delete' THEN DELETE
WHEN MATCHED AND incoming.revision >= stored.revision THEN UPDATE SET *
WHEN NOT MATCHED AND lower(incoming.op) IS DISTINCT FROM 'delete' THEN INSERT *

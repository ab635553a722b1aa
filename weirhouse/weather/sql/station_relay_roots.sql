-- Walks down from the stations at which a chain ends. Whatever is not reached that way leads into a loop.
WITH RECURSIVE ending AS (
    SELECT station_id, if(relay_id IS NULL, 'connected', 'broken') AS outcome,
           if(relay_id IS NULL, station_id, NULL) AS gateway_id, if(relay_id IS NULL, 0, NULL) AS hops
    FROM stations
    WHERE relay_id IS NULL OR relay_id NOT IN (SELECT station_id FROM stations)
    UNION ALL
    SELECT stations.station_id, outcome, gateway_id, hops + 1 FROM stations JOIN ending ON relay_id = ending.station_id
)
SELECT station_id, coalesce(outcome, 'loop') AS outcome, gateway_id, hops
FROM stations LEFT JOIN ending USING (station_id)

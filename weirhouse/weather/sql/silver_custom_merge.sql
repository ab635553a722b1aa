-- Each step of the recursion is the table after one more batch.
WITH RECURSIVE winners AS (
    SELECT * FROM batched_changes
    WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch, station_id ORDER BY revision DESC, change_id DESC) = 1
),
states AS (
    SELECT 0::BIGINT AS batch, station FROM stations AS station
    UNION ALL
    SELECT coalesce(t.batch + 1, s.batch),
           CASE WHEN t.station IS NULL OR s.revision >= t.station.revision
                THEN if(lower(s.op) = 'delete', NULL, s.station) ELSE t.station END
    FROM states AS t
    FULL JOIN (FROM winners WHERE batch = (SELECT max(batch) + 1 FROM states)) AS s
        ON s.station_id = t.station.station_id
    WHERE coalesce(t.batch + 1, s.batch) <= (SELECT max(batch) FROM winners)
)
SELECT unnest(station) FROM states WHERE batch = (SELECT max(batch) FROM states) AND station IS NOT NULL

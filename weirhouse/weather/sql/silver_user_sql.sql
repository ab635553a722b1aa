-- Each step of the recursion is the merged table after one more batch.
WITH RECURSIVE winners AS (
    SELECT * FROM batched_changes
    WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch, station_id ORDER BY revision DESC, change_id DESC) = 1
),
states AS (
    SELECT 0::BIGINT AS batch, station FROM stations AS station
    UNION ALL
    SELECT coalesce(t.batch + 1, s.batch), coalesce(s.station, t.station)
    FROM states AS t
    FULL JOIN (
        FROM winners
        WHERE batch = (SELECT max(batch) + 1 FROM states)
          AND (relay_id IS NULL OR relay_id IN (SELECT station.station_id FROM states WHERE station.status = 'active'))
    ) AS s ON s.station_id = t.station.station_id
    WHERE coalesce(t.batch + 1, s.batch) <= (SELECT max(batch) FROM winners)
),
appended AS (
    FROM (SELECT 0::BIGINT AS batch, station FROM stations AS station UNION ALL SELECT batch, station FROM winners)
    QUALIFY batch = 0 OR coalesce(station.revision > max(station.revision) OVER (
        PARTITION BY station.station_id ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), station.revision IS NOT NULL)
)
SELECT 'merge' AS statement, unnest(station) FROM states WHERE batch = (SELECT max(batch) FROM states)
UNION ALL
SELECT 'insert', unnest(station) FROM appended

WITH winners AS (
    FROM station_changes QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY revision DESC, change_id DESC) = 1
)
SELECT station_id,
       CASE WHEN t.station_id IS NULL THEN 'insert'
            WHEN s.change_id IS NULL THEN 'untouched'
            WHEN s.revision >= t.revision THEN 'update'
            WHEN s.revision < t.revision THEN 'stale'
            ELSE 'blocked' END AS action,
       s.change_id, t.revision AS stored_revision, s.revision AS new_revision
FROM stations AS t FULL JOIN winners AS s USING (station_id)

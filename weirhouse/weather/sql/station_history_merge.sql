WITH versions AS (
    FROM (
        SELECT station_id, changed_at, status, NULL AS change_id FROM stations
        UNION ALL
        SELECT station_id, changed_at, if(lower(op) = 'delete', 'deleted', status), change_id FROM station_changes
    )
    WHERE station_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, changed_at ORDER BY change_id DESC) = 1
),
starts AS (
    FROM versions
    WINDOW in_order AS (PARTITION BY station_id ORDER BY changed_at)
    QUALIFY row_number() OVER in_order = 1 OR status IS DISTINCT FROM lag(status) OVER in_order
)
SELECT station_id, status, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY station_id ORDER BY changed_at) AS valid_to, valid_to IS NULL AS is_current
FROM starts

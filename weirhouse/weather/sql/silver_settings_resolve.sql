WITH cells AS (SELECT pipeline_id, nullif(trim(COLUMNS(* EXCLUDE (pipeline_id)), ' '), '') FROM silver_sheet)
SELECT pipeline_id,
       silver_checkpoint || if(ends_with(silver_checkpoint, '/'), '', '/') || '_delta' AS "checkpoint",
       lower(use_schema) IS NOT DISTINCT FROM 'true' AS use_schema,
       nullif(array_to_string([trim(c, ' ') FOR c IN split(partition_cols, ';') IF trim(c, ' ') != ''], ','), '')
           AS partition_cols,
       coalesce(trigger_interval, '120 seconds') AS trigger_interval,
       lower(trigger_interval) IS NOT DISTINCT FROM 'availablenow' AS drains,
       coalesce(maxBytesPerTrigger, '1g') AS max_bytes,
       try_strptime(
           regexp_extract(delta_starting_timestamp, '^\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?$'),
           ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']
       ) AT TIME ZONE 'UTC' AS starting_time,
       delta_starting_timestamp IS NOT NULL AND starting_time IS NULL AS start_invalid
FROM cells

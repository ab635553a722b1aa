WITH cells AS (SELECT pipeline_id, nullif(trim(COLUMNS(* EXCLUDE (pipeline_id)), ' '), '') FROM bronze_sheet),
numbers AS (
    SELECT *,
           TRY_CAST(regexp_extract(maxOffsetsPerTrigger, '^[+-]?[0-9]{1,18}$') AS BIGINT) AS cap,
           TRY_CAST(regexp_extract(minPartitions, '^[+-]?[0-9]{1,18}$') AS BIGINT) AS min_partitions,
           TRY_CAST(regexp_extract(optimize_batch_frequency, '^[+-]?[0-9]{1,18}$') AS BIGINT) AS period
    FROM cells
)
SELECT pipeline_id, kafka_topic || '_' || region || '_stream' AS stream_name,
       coalesce(trigger_interval, '120 seconds') AS trigger_interval,
       lower(trigger_interval) IS NOT DISTINCT FROM 'availablenow' AS drains,
       if(maxOffsetsPerTrigger IS NULL, NULL, coalesce(cap, 1000)) AS max_offsets,
       min_partitions,
       lower(optimized_write) IS DISTINCT FROM 'false' AS compacts,
       CASE WHEN period IS NULL THEN 10 WHEN period > 0 THEN period END AS compact_every
FROM numbers

SELECT *, count(*) AS row_count
FROM (
    SELECT env, 'bronze' AS layer, 'pipeline_id' AS key_set, pipeline_id AS first_value, NULL AS second_value
    FROM bronze_per_env
    UNION ALL SELECT env, 'bronze', 'kafka_topic,region', kafka_topic, region FROM bronze_per_env
    UNION ALL SELECT env, 'bronze', 'bronze_table,region', bronze_table, region FROM bronze_per_env
    UNION ALL SELECT env, 'bronze', 'bronze_checkpoint', bronze_checkpoint, NULL FROM bronze_per_env
    UNION ALL SELECT env, 'silver', 'pipeline_id', pipeline_id, NULL FROM silver_per_env
    UNION ALL SELECT env, 'silver', 'silver_table', silver_table, NULL FROM silver_per_env
    UNION ALL SELECT env, 'silver', 'silver_checkpoint', silver_checkpoint, NULL FROM silver_per_env
)
GROUP BY ALL
HAVING count(*) > 1

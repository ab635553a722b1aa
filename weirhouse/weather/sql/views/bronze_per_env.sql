SELECT env, sheet.* REPLACE (
    replace(kafka_topic, '{env}', env) AS kafka_topic,
    replace(bronze_table, '{env}', env) AS bronze_table,
    replace(bronze_checkpoint, '{env}', env) AS bronze_checkpoint
)
FROM bronze_control AS sheet, unnest(['test', 'stg', 'prd']) AS envs(env)

SELECT env, sheet.* REPLACE (
    replace(bronze_table, '{env}', env) AS bronze_table,
    replace(silver_table, '{env}', env) AS silver_table,
    replace(silver_checkpoint, '{env}', env) AS silver_checkpoint,
    replace(silver_transformation_json_path, '{env}', env) AS silver_transformation_json_path,
    replace(schema_json_loc, '{env}', env) AS schema_json_loc,
    replace(silver_custom_merge_path, '{env}', env) AS silver_custom_merge_path
)
FROM silver_control AS sheet, unnest(['test', 'stg', 'prd']) AS envs(env)

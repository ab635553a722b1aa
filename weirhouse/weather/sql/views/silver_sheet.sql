-- The silver sheet for the test environment.
SELECT *, bronze_database || '.' || bronze_table AS source, silver_database || '.' || silver_table AS target
FROM (
    SELECT * REPLACE (
        replace(bronze_table, '{env}', 'test') AS bronze_table,
        replace(silver_table, '{env}', 'test') AS silver_table,
        replace(silver_checkpoint, '{env}', 'test') AS silver_checkpoint,
        replace(silver_transformation_json_path, '{env}', 'test') AS silver_transformation_json_path,
        replace(schema_json_loc, '{env}', 'test') AS schema_json_loc,
        replace(silver_custom_merge_path, '{env}', 'test') AS silver_custom_merge_path
    )
    FROM silver_control
)

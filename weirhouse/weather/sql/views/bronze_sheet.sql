-- The bronze sheet for the test environment.
SELECT *, bronze_database || '.' || bronze_table AS target
FROM (
    SELECT * REPLACE (
        replace(kafka_topic, '{env}', 'test') AS kafka_topic,
        replace(bronze_table, '{env}', 'test') AS bronze_table,
        replace(bronze_checkpoint, '{env}', 'test') AS bronze_checkpoint
    )
    FROM bronze_control
)

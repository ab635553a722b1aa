SELECT DISTINCT lower(bronze_database) AS bronze_database, lower(bronze_table) AS bronze_table,
       ordinal, column_name, data_type, column_name = 'kafka_date' AS is_partition
FROM bronze_sheet, (
    VALUES (0, 'key', 'binary'), (1, 'topic', 'string'), (2, 'partition', 'int'), (3, 'offset', 'bigint'),
           (4, 'timestamp', 'timestamp'), (5, 'timestampType', 'int'), (6, 'value', 'binary'),
           (7, 'headers', 'array<struct<key:string,value:binary>>'), (8, 'kafka_date', 'date')
) AS layout(ordinal, column_name, data_type)
WHERE regexp_full_match(target, '\w+\.\w+')

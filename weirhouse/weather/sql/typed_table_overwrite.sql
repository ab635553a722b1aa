WITH parsed AS (
    SELECT *, [temperature, replace(precipitation, '%', ''), replace(humidity, '%', ''), replace(wind, ' mph', '')]
               AS texts,
           [TRY_CAST(regexp_extract(t, '^ *([+-]?[0-9]{1,9})([.][0-9]+)? *$', 1) AS INT) FOR t IN texts] AS numbers
    FROM weather_history
)
SELECT kafka_topic, kafka_partition, kafka_offset, kafka_timestamp, location,
       numbers[1] AS temperature, numbers[2] AS precipitation, numbers[3] AS humidity, numbers[4] AS wind,
       (list_count(texts) - list_count(numbers))::INT AS unreadable
FROM parsed

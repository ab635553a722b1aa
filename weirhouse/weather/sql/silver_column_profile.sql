SELECT kafka_date, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(*) FILTER (trim(text, ' ') = '') AS blank_count, count(DISTINCT text) AS distinct_count,
       max(length(text))::INT AS max_length
FROM weather_history
UNPIVOT INCLUDE NULLS (text FOR column_name IN (location, time, info, temperature, precipitation, humidity, wind))
GROUP BY ALL

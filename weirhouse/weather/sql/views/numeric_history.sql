-- The same rows with the four measures as whole numbers.
SELECT * REPLACE (
    TRY_CAST(regexp_extract(temperature, '^ *([+-]?[0-9]{1,9})([.][0-9]+)? *$', 1) AS INT) AS temperature,
    TRY_CAST(regexp_extract(replace(precipitation, '%', ''), '^ *([+-]?[0-9]{1,9})([.][0-9]+)? *$', 1) AS INT)
        AS precipitation,
    TRY_CAST(regexp_extract(replace(humidity, '%', ''), '^ *([+-]?[0-9]{1,9})([.][0-9]+)? *$', 1) AS INT) AS humidity,
    TRY_CAST(regexp_extract(replace(wind, ' mph', ''), '^ *([+-]?[0-9]{1,9})([.][0-9]+)? *$', 1) AS INT) AS wind
)
FROM weather_history

SELECT topic, partition, "offset", location,
       numbers[1] AS temperature, numbers[2] AS precipitation, numbers[3] AS humidity, numbers[4] AS wind
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(measure, '[\x00-\x20\x7f]*[+-]?([0-9]+|[0-9]*[.][0-9]*)[\x00-\x20\x7f]*')
             THEN TRY_CAST(regexp_replace(regexp_extract(measure, '[-+0-9.]+'), '^([+-]?)([0-9]*).*', '\10\2') AS INT)
        END
        FOR measure IN [temperature, replace(precipitation, '%', ''), replace(humidity, '%', ''), replace(wind, ' mph', '')]
    ] AS numbers
    FROM parsed_readings
)

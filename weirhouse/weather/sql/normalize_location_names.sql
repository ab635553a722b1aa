WITH spelled AS (
    SELECT location, count(*) AS row_count, nullif(trim(regexp_replace(location, '[ +]+', ' ', 'g'), ' '), '') AS tidy
    FROM weather_history
    WHERE location IS NOT NULL
    GROUP BY location
),
cleaned AS (
    SELECT location, row_count, array_to_string(
        [if(regexp_matches(tidy[i - 1], '\pL'), lower(tidy[i]), upper(tidy[i]))
         FOR i IN generate_series(1, length(tidy))], ''
    ) AS clean_name
    FROM spelled
)
SELECT location, clean_name, row_count, count(*) OVER (PARTITION BY clean_name) AS spellings FROM cleaned

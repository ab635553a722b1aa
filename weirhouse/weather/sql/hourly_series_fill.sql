WITH hours AS (
    SELECT location, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hourly_means
    GROUP BY location
),
matched AS (
    SELECT hours.*, readings, temperature, epoch(hours.hour_start) - epoch(observed.hour_start) AS age
    FROM hours ASOF JOIN hourly_means AS observed
        ON hours.location = observed.location AND hours.hour_start >= observed.hour_start
)
SELECT location, hour_start, if(age = 0, readings, 0) AS readings,
       if(age <= 6 * 3600, temperature, NULL) AS temperature,
       CASE WHEN age = 0 THEN 'observed' WHEN age <= 6 * 3600 THEN 'carried' ELSE 'missing' END AS origin
FROM matched

SELECT later.location, later.hour_start AS target_hour, earlier.temperature AS earlier_mean, later.temperature AS actual
FROM hourly_means AS later
JOIN hourly_means AS earlier
    ON earlier.location = later.location AND earlier.hour_start = later.hour_start - INTERVAL 3 HOUR
WHERE later.hour_start >= '2025-02-24 00:00:00+00'

WITH days_once AS (
    SELECT DISTINCT topic, partition, "offset", location, day, day_number FROM forecast_days WHERE key IS NOT NULL
)
SELECT topic, partition, "offset", location, hour_pos,
       (day.date + to_hours(slot.hour)) AT TIME ZONE 'UTC' AS valid_at,
       (slot.temperature::DOUBLE - 32) * 5 / 9 AS temperature_c,
       slot.wind * 1.609344::DOUBLE AS wind_kmh
FROM (SELECT *, unnest(day.hours) AS slot, generate_subscripts(day.hours, 1)::INT - 1 AS hour_pos FROM days_once)
WHERE temperature_c <= 0 AND wind_kmh >= 15

SELECT topic, partition, "offset", location, issued_at,
       day.date AS forecast_date, slot.hour, slot.temperature, slot.wind
FROM (SELECT *, unnest(day.hours) AS slot FROM forecast_days)

SELECT location, day.date AS forecast_date, issued_at, model, day.high, day.low, day.rain
FROM forecast_days
WHERE location IS NOT NULL AND issued_at IS NOT NULL AND day.date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location, day.date
    ORDER BY issued_at DESC, batch_week DESC, "offset" DESC, "partition" DESC, topic DESC, day_number DESC
) = 1

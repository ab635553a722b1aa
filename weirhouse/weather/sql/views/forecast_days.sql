-- One row per element of a forecast's days.
SELECT *, unnest(days) AS day, generate_subscripts(days, 1) AS day_number FROM parsed_forecasts

SELECT topic, partition, "offset", location, day.date AS forecast_date, day.high, alert_pos, alert.kind, alert.level
FROM (SELECT *, unnest(alerts) AS alert, generate_subscripts(alerts, 1)::INT - 1 AS alert_pos FROM forecast_days)

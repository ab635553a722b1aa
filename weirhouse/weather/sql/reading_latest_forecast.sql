WITH forecasts AS (
    SELECT key, timestamp, "offset", model
    FROM parsed_forecasts
    QUALIFY row_number() OVER (PARTITION BY key, timestamp ORDER BY "offset" DESC, "partition" DESC, topic DESC) = 1
)
SELECT r.topic, r.partition, r."offset", r.timestamp,
       f."offset" AS forecast_offset, f.timestamp AS forecast_timestamp, model
FROM (SELECT DISTINCT topic, partition, "offset", key, timestamp FROM weather_messages) AS r
ASOF LEFT JOIN forecasts AS f ON r.key = f.key AND r.timestamp >= f.timestamp

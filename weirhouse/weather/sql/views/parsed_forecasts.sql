-- Forecast messages with their typed fields.
SELECT * EXCLUDE (text), date_trunc('week', arrived_at AT TIME ZONE 'UTC')::DATE AS batch_week,
       unnest(json_transform((CASE WHEN json_valid(text) THEN text END) -> '$.data', '{
           "location": "VARCHAR", "issued_at": "TIMESTAMPTZ", "model": "VARCHAR", "run": "BIGINT",
           "confidence": "DOUBLE", "official": "BOOLEAN", "tags": "MAP(VARCHAR, VARCHAR)",
           "days": [{
               "date": "DATE", "high": "INT", "low": "INT", "rain": "DECIMAL(6, 2)",
               "hours": [{"hour": "INT", "temperature": "INT", "wind": "INT"}]
           }],
           "alerts": [{"kind": "VARCHAR", "level": "INT"}]
       }'))
FROM (SELECT *, TRY(decode(value)) AS text FROM forecast_messages)

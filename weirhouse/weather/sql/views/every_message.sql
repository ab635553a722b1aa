SELECT * FROM weather_messages UNION ALL SELECT * FROM forecast_messages

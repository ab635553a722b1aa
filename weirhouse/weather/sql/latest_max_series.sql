SELECT kafka_timestamp, max(temperature) AS temperature FROM numeric_history GROUP BY ALL ORDER BY 1 DESC LIMIT 2

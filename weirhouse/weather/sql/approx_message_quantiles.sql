SELECT topic, measure, "percent", count(*) AS row_count
FROM every_message, unnest(['delay_ms', 'value_bytes']) AS measures(measure),
     unnest([50, 90, 95, 99]) AS shares("percent")
GROUP BY ALL

SELECT topic, kafka_date, count(*) AS row_count FROM decoded_messages GROUP BY topic, ROLLUP (kafka_date)

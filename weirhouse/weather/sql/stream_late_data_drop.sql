WITH watermarks AS (
    SELECT batch_week,
           max(max(epoch_ms(timestamp))) OVER (ORDER BY batch_week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - 3 * 86400000 AS watermark_ms
    FROM decoded_messages
    GROUP BY batch_week
)
SELECT topic, hex(key) AS key_hex, timestamp, min(batch_week) AS batch_week
FROM decoded_messages JOIN watermarks USING (batch_week)
WHERE epoch_us(timestamp) > greatest(watermark_ms, 0) * 1000
GROUP BY ALL

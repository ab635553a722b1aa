WITH observed AS (
    SELECT location, kafka_date, max(temperature) AS observed_high FROM numeric_readings GROUP BY ALL
),
predicted AS (
    SELECT DISTINCT topic, partition, "offset", day_number, location, model, day.date AS kafka_date, day.high,
           (day.date - (issued_at AT TIME ZONE 'UTC')::DATE)::INT AS lead_days
    FROM forecast_days
    WHERE issued_at IS NOT NULL
)
SELECT model, lead_days, count(*) AS pairs, avg(high - observed_high) AS bias,
       avg(abs(high - observed_high)) AS mean_abs_error
FROM predicted JOIN observed USING (location, kafka_date)
WHERE high IS NOT NULL AND observed_high IS NOT NULL
GROUP BY ALL

SELECT topic, partition, "offset", location, issued_at, model, run, confidence, official,
       tags['desk'] AS desk, cardinality(tags)::INT AS tag_count, len(days)::INT AS day_count,
       days[1].date AS first_date, days[1].rain AS first_rain
FROM parsed_forecasts

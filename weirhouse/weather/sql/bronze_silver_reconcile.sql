WITH sides AS (
    SELECT *, max(if(in_silver, "offset", NULL)) OVER (PARTITION BY topic, "partition") AS last_loaded
    FROM (SELECT DISTINCT topic, partition, "offset", true AS in_bronze FROM weather_messages)
    FULL JOIN (
        SELECT DISTINCT kafka_topic AS topic, kafka_partition AS partition, kafka_offset AS "offset", true AS in_silver
        FROM weather_history
    ) USING (topic, partition, "offset")
)
SELECT topic, partition,
       count(*) FILTER (in_bronze AND in_silver) AS loaded,
       count(*) FILTER (in_bronze IS NULL) AS silver_only,
       count(*) FILTER (in_silver IS NULL AND "offset" < last_loaded) AS skipped,
       count(*) FILTER (in_silver IS NULL AND coalesce("offset" > last_loaded, true)) AS pending
FROM sides
GROUP BY ALL

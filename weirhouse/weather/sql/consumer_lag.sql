WITH latest AS (
    SELECT consumer_group, topic, partition, next_offset AS committed_offset
    FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY consumer_group, topic, "partition" ORDER BY committed_at DESC, next_offset DESC
    ) = 1
),
assigned AS (
    SELECT consumer_group, topic, partition FROM latest
    UNION
    SELECT consumer_group, topic, weather_messages.partition FROM latest JOIN weather_messages USING (topic)
)
SELECT consumer_group, topic, partition, committed_offset, max("offset") + 1 AS end_offset,
       count(DISTINCT "offset") FILTER (coalesce("offset" >= committed_offset, true)) AS unread_messages,
       min(arrived_at) FILTER (coalesce("offset" >= committed_offset, true)) AS oldest_unread
FROM assigned
LEFT JOIN latest USING (consumer_group, topic, partition)
LEFT JOIN weather_messages USING (topic, partition)
GROUP BY ALL

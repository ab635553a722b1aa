-- Reading messages with their day, week of arrival, text and, if it is valid JSON, document.
SELECT *, CASE WHEN json_valid(text) THEN text END AS document,
       coalesce(text, regexp_replace(
           array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(value), '..')], ''),
           '[^\x00-\x7f]', chr(65533), 'g'
       )) AS payload
FROM (
    SELECT *, TRY(decode(value)) AS text,
           (timestamp AT TIME ZONE 'UTC')::DATE AS kafka_date,
           date_trunc('week', arrived_at AT TIME ZONE 'UTC')::DATE AS batch_week
    FROM weather_messages
)

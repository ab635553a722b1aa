-- Adds each batch's latest count for a door to that door's total.
MERGE INTO @silver_table AS total
USING @temp_table AS latest
ON latest.door = total.door
WHEN MATCHED THEN UPDATE SET visitors = total.visitors + latest.visitors, counted_at = latest.counted_at
WHEN NOT MATCHED THEN INSERT *

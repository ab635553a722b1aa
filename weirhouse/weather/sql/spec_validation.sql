WITH found AS (
    SELECT silver_sheet.*, path,
           CASE WHEN json_valid(content) AND TRY(json_type(content)) = 'OBJECT' THEN content END AS spec,
           lower(trim(use_schema, ' ')) = 'true' AS uses_schema,
           coalesce((spec -> 'merge_cols')::VARCHAR, 'null') NOT IN ('null', '""', '[]', '{}') AS merges,
           coalesce((spec -> 'sequence_dict')::VARCHAR, 'null') NOT IN ('null', '""', '[]', '{}') AS has_sequence
    FROM silver_sheet LEFT JOIN config_files ON path = silver_transformation_json_path
),
checked AS (
    SELECT pipeline_id,
           path IS NULL AS spec_missing,
           path IS NOT NULL AND spec IS NULL AS spec_malformed,
           NOT list_has_all(
               ['stream_filter', 'stream_dedup', 'watermark_col', 'explode', 'pos_explode', 'select', 'where',
                'merge_cols', 'sequence_dict', 'sink_filter'],
               json_keys(spec)
           ) AS unknown_key,
           merges AND NOT has_sequence AS no_sequence,
           list_bool_or([len(split(entry, ';')) != 2 FOR entry IN (spec ->> '$.pos_explode.*')]) AS bad_position,
           spec IS NOT NULL AND silver_custom_merge_path IS NOT NULL AND NOT merges AS merge_unused,
           uses_schema AND NOT EXISTS (FROM config_files AS file WHERE file.path = schema_json_loc) AS schema_missing,
           uses_schema AND NOT ends_with(schema_json_loc, '.json') AS schema_suffix,
           silver_custom_merge_path NOT IN (SELECT path FROM config_files) AS merge_missing
    FROM found
)
SELECT DISTINCT pipeline_id, problem
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (pipeline_id)) INTO NAME problem VALUE failed)
WHERE failed

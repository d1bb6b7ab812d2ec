SELECT line_id, drop_name, file_name, problem, len(fields)::INTEGER AS field_count, column_name
FROM source_records WHERE problem IS NOT NULL

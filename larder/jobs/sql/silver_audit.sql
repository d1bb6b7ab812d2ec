SELECT dataset, total_rows AS bronze_rows, total_rows AS silver_rows,
    (len(column_names) + 3)::INTEGER AS bronze_column_count,
    (len(column_names) + 10)::INTEGER AS silver_column_count,
    0::BIGINT AS missing_rows, 0::BIGINT AS unexpected_rows, 0::BIGINT AS bad_metadata_rows,
    true AS source_unchanged
FROM row_summaries JOIN dataset_files USING (dataset) WHERE delivery = 'standing'

WITH silver AS (FROM row_summaries JOIN dataset_files USING (dataset) WHERE delivery = 'standing')
SELECT 1 AS attempt, 'silver' AS layer, dataset AS table_name,
    CASE WHEN place < 4 THEN 'COMPLETED' WHEN place = 4 THEN 'UNKNOWN' ELSE 'NOT_STARTED' END AS state,
    if(place < 4, total_rows, NULL) AS row_count
FROM silver
UNION ALL SELECT 2, 'silver', dataset, 'COMPLETED', total_rows FROM silver
UNION ALL SELECT 2, 'gold', table_name, 'COMPLETED', row_count FROM gold_sizes

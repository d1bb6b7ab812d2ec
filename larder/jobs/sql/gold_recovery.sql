SELECT 1 AS attempt, table_name,
    CASE place WHEN 1 THEN 'COMPLETED' WHEN 2 THEN 'UNKNOWN' ELSE 'NOT_STARTED' END AS state,
    if(place <= 2, row_count, NULL) AS row_count
FROM gold_sizes
UNION ALL SELECT 2, table_name, 'COMPLETED', row_count FROM gold_sizes

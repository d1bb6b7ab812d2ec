SELECT table_name,
    if(EXISTS (FROM gold_faults WHERE delivery = 'standing') OR min(row_count) OVER () = 0,
       'REFUSED', 'PUBLISHED') AS status,
    if(EXISTS (FROM gold_faults WHERE delivery = 'standing') OR min(row_count) OVER () = 0,
       NULL, row_count) AS row_count
FROM gold_sizes

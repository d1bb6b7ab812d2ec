WITH typed AS MATERIALIZED (
    SELECT drop_name, dataset, fields AS f, [try_cast(x AS BIGINT) FOR x IN fields] AS n
    FROM source_records
),
drop_orders AS (
    SELECT drop_name, n[1] AS order_id, n[2] AS user_id, f[3] AS eval_set
    FROM typed WHERE dataset = 'orders'
),
drop_items AS (
    SELECT drop_name, n[1] AS order_id, n[2] AS product_id, dataset[-5:] AS eval_set
    FROM typed WHERE dataset LIKE 'order_products%'
),
wanted_parents(drop_name, dataset, id) AS (
    SELECT drop_name, 'aisles', n[3] FROM typed WHERE dataset = 'products'
    UNION ALL SELECT drop_name, 'departments', n[4] FROM typed WHERE dataset = 'products'
    UNION ALL SELECT drop_name, 'products', product_id FROM drop_items
),
failures(drop_name, place) AS (
    SELECT drop_name, 1 FROM source_files WHERE status != 'OK' OR malformed > 0
    UNION ALL SELECT drop_name, 2 FROM source_files WHERE records = 0
    UNION ALL SELECT drop_name, 2 FROM typed WHERE (n[1] > 0 AND CASE
        WHEN dataset = 'orders' THEN n[2] > 0 AND f[3] IN ('prior', 'train', 'test') AND n[4] > 0
            AND n[5] BETWEEN 0 AND 6 AND n[6] BETWEEN 0 AND 23
            AND coalesce(try_cast(f[7] AS DOUBLE), 0) >= 0
        WHEN dataset = 'products' THEN trim(f[2], ' ') != '' AND n[3] > 0 AND n[4] > 0
        WHEN dataset IN ('aisles', 'departments') THEN trim(f[2], ' ') != ''
        ELSE n[2] > 0 AND n[3] > 0 AND n[4] IN (0, 1) END) IS NOT TRUE
    UNION ALL SELECT drop_name, 2 FROM typed
    GROUP BY drop_name, dataset, n[1], if(dataset LIKE 'order_products%', n[2], 0)
    HAVING count(*) > 1
    UNION ALL SELECT drop_name, 2 FROM wanted_parents
    ANTI JOIN (SELECT drop_name, dataset, n[1] AS id FROM typed) USING (drop_name, dataset, id)
    UNION ALL SELECT drop_name, 2
    FROM drop_items ANTI JOIN drop_orders USING (drop_name, order_id, eval_set)
    UNION ALL SELECT drop_name, 3
    FROM drop_orders ANTI JOIN drop_items USING (drop_name, order_id) WHERE eval_set != 'test'
),
stages(drop_name, place, stage, size) AS (
    SELECT drop_name, unnest([1, 2]), unnest(['bronze', 'silver']), sum(records)
    FROM source_files GROUP BY drop_name
    UNION ALL
    SELECT drop_name, 3, 'gold',
        sum(records) FILTER (dataset NOT IN ('aisles', 'departments'))
        + (SELECT count(DISTINCT (user_id, eval_set)) FROM drop_orders WHERE drop_name = s.drop_name)
    FROM source_files s GROUP BY drop_name
)
SELECT drop_name, stage,
    CASE WHEN place = failed_at THEN 'FAILED' WHEN place > failed_at THEN 'SKIPPED'
         ELSE 'SUCCESS' END AS status,
    if(status = 'SUCCESS', size, NULL)::BIGINT AS rows_written
FROM stages
LEFT JOIN (SELECT drop_name, min(place) AS failed_at FROM failures GROUP BY ALL) USING (drop_name)

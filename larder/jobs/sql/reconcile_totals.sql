WITH matched AS (
    SELECT 'products' AS dataset, NULL::INTEGER AS reordered,
        (EXISTS (FROM aisles WHERE aisle_id = p.aisle_id)
         AND EXISTS (FROM departments WHERE department_id = p.department_id))::BIGINT AS matches
    FROM incoming_products p
    UNION ALL
    SELECT 'order_products_' || item_set, reordered,
        (SELECT count(*) FROM incoming_orders WHERE order_id = i.order_id AND eval_set = item_set)
    FROM incoming_items i
)
SELECT dataset, count(matches) AS source_rows, coalesce(sum(matches), 0)::BIGINT AS target_rows,
    count(*) FILTER (matches = 0) AS lost_records,
    coalesce(sum(matches - 1) FILTER (matches > 1), 0)::BIGINT AS multiplied_records,
    if(dataset = 'products', NULL, count(*) FILTER (reordered = 1)) AS source_reordered,
    if(dataset = 'products', NULL, coalesce(sum(matches) FILTER (reordered = 1), 0))::BIGINT
        AS target_reordered,
    if(lost_records + multiplied_records = 0, 'PASS', 'FAIL') AS status
FROM dataset_files LEFT JOIN matched USING (dataset)
WHERE dataset LIKE '%products%' GROUP BY dataset

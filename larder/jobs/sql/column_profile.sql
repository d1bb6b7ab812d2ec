WITH cells(dataset, texts) AS (
    SELECT 'orders', [
        order_id::TEXT, user_id::TEXT, eval_set, order_number::TEXT, order_dow::TEXT,
        order_hour_of_day::TEXT, if(days_since_prior_order = 0, '0', days_since_prior_order::TEXT)]
    FROM incoming_orders
    UNION ALL SELECT 'products', [product_id::TEXT, product_name, aisle_id::TEXT, department_id::TEXT]
    FROM incoming_products
    UNION ALL SELECT 'aisles', [aisle_id::TEXT, aisle] FROM aisles
    UNION ALL SELECT 'departments', [department_id::TEXT, department] FROM departments
    UNION ALL SELECT 'order_products_' || item_set,
        [order_id::TEXT, product_id::TEXT, add_to_cart_order::TEXT, reordered::TEXT]
    FROM incoming_items
),
measured AS (
    SELECT dataset, column_names[n] AS column_name, texts IS NOT NULL AS is_row, texts[n] AS cell,
        if(column_types[n] = 'text', length(cell), try_cast(cell AS DOUBLE)) AS magnitude
    FROM (SELECT *, generate_subscripts(column_names, 1) AS n FROM dataset_files)
    LEFT JOIN cells USING (dataset)
)
SELECT dataset, column_name, count(*) FILTER (is_row) AS total_rows,
    total_rows - count(cell) AS null_rows, count(DISTINCT cell) AS distinct_values,
    min(magnitude) FILTER (NOT isnan(magnitude)) AS min_value,
    max(magnitude) FILTER (NOT isnan(magnitude)) AS max_value
FROM measured GROUP BY dataset, column_name

WITH single_orders AS (
    FROM judged_orders WHERE delivery = 'incoming' AND len(failed) = 0
    QUALIFY count(*) OVER (PARTITION BY order_id) = 1
),
kept_aisles AS (
    FROM aisles WHERE aisle_id > 0 AND trim(aisle, ' ') != ''
    QUALIFY count(*) OVER (PARTITION BY aisle_id) = 1
),
kept_departments AS (
    FROM departments WHERE department_id > 0 AND trim(department, ' ') != ''
    QUALIFY count(*) OVER (PARTITION BY department_id) = 1
),
kept_products AS (
    FROM (
        FROM judged_products WHERE delivery = 'incoming' AND len(failed) = 0
        QUALIFY count(*) OVER (PARTITION BY product_id) = 1
    )
    SEMI JOIN kept_aisles USING (aisle_id) SEMI JOIN kept_departments USING (department_id)
),
kept_items AS (
    SELECT i.*, user_id, eval_set, o._batch_id AS order_batch
    FROM (
        FROM judged_items WHERE delivery = 'incoming' AND len(failed) = 0
        QUALIFY count(*) OVER (PARTITION BY dataset, order_id, product_id) = 1
    ) i
    JOIN single_orders o ON o.order_id = i.order_id AND eval_set = item_set
    SEMI JOIN kept_products USING (product_id)
),
kept_orders AS (
    FROM single_orders WHERE eval_set = 'test' OR order_id IN (SELECT order_id FROM kept_items)
),
links(table_name, dataset, _batch_id, source_row, gold_row) AS (
    SELECT 'gold_dim_product', 'products', _batch_id, [product_id], product_id::VARCHAR
    FROM kept_products
    UNION ALL SELECT 'gold_dim_product', 'aisles', c._batch_id, [aisle_id], product_id
    FROM kept_products JOIN kept_aisles c USING (aisle_id)
    UNION ALL SELECT 'gold_dim_product', 'departments', c._batch_id, [department_id], product_id
    FROM kept_products JOIN kept_departments c USING (department_id)
    UNION ALL SELECT 'gold_fact_order_items', 'orders', order_batch, [order_id],
        order_id || '/' || product_id
    FROM kept_items
    UNION ALL SELECT unnest(['gold_fact_order_items', 'gold_fact_orders', 'gold_user_behavior']),
        dataset, _batch_id, [order_id, product_id],
        unnest([order_id || '/' || product_id, order_id::VARCHAR, user_id || eval_set])
    FROM kept_items
    UNION ALL SELECT unnest(['gold_fact_orders', 'gold_user_behavior']), 'orders', _batch_id,
        [order_id], unnest([order_id::VARCHAR, user_id || eval_set])
    FROM kept_orders
)
SELECT table_name, dataset, _batch_id,
    count(DISTINCT source_row) AS source_rows, count(DISTINCT gold_row) AS gold_rows
FROM links GROUP BY ALL

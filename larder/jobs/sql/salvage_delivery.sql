WITH single_orders AS (
    FROM judged_orders WHERE delivery = 'incoming' AND len(failed) = 0
    QUALIFY count(*) OVER (PARTITION BY order_id) = 1
),
single_categories AS (
    FROM judged_categories WHERE delivery = 'incoming' AND len(failed) = 0
    QUALIFY count(*) OVER (PARTITION BY dataset, id) = 1
),
single_products AS (
    SELECT product_id, aisle_id IN (SELECT id FROM single_categories WHERE dataset = 'aisles')
        AND department_id IN (SELECT id FROM single_categories WHERE dataset = 'departments') AS kept
    FROM judged_products WHERE delivery = 'incoming' AND len(failed) = 0
    QUALIFY count(*) OVER (PARTITION BY product_id) = 1
),
single_items AS (
    SELECT dataset, order_id, product_id IN (SELECT product_id FROM single_products WHERE kept)
        AND EXISTS (FROM single_orders WHERE order_id = i.order_id AND eval_set = item_set) AS kept
    FROM judged_items i WHERE delivery = 'incoming' AND len(failed) = 0
    QUALIFY count(*) OVER (PARTITION BY dataset, order_id, product_id) = 1
),
singles(dataset, kept) AS (
    SELECT 'orders', eval_set = 'test' OR order_id IN (SELECT order_id FROM single_items WHERE kept)
    FROM single_orders
    UNION ALL SELECT dataset, true FROM single_categories
    UNION ALL SELECT 'products', kept FROM single_products
    UNION ALL SELECT dataset, kept FROM single_items
)
SELECT dataset, total_rows, invalid_rows, valid_rows - count(kept) AS repeated_rows,
    count(*) FILTER (NOT kept) AS unlinked_rows, count(*) FILTER (kept) AS kept_rows
FROM row_summaries LEFT JOIN singles USING (dataset)
WHERE delivery = 'incoming' GROUP BY dataset, total_rows, invalid_rows, valid_rows

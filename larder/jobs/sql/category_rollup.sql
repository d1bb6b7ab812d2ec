SELECT level, category_id, category, count(*) AS occurrences,
    count(*) FILTER (reordered = 1) AS reordered_items, reordered_items / occurrences AS reorder_rate,
    count(DISTINCT order_id) AS distinct_orders, count(DISTINCT user_id) AS distinct_buyers
FROM (
    SELECT unnest(['aisle', 'department', 'all']) AS level,
        unnest([aisle_id, department_id, 0]) AS category_id,
        unnest([aisle, department, NULL]) AS category, order_id, user_id, reordered
    FROM standing_items JOIN products USING (product_id) LEFT JOIN basket_orders USING (order_id)
    LEFT JOIN aisles USING (aisle_id) LEFT JOIN departments USING (department_id)
)
GROUP BY level, category_id, category

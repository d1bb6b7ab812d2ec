SELECT 'orders' AS entity, order_id, NULL::BIGINT AS product_id,
    if(order_id IS NULL, 'NULL_KEY', 'REPEATED_KEY') AS problem, count(*) AS row_count,
    count(DISTINCT (
        user_id, eval_set, order_number, order_dow, order_hour_of_day, days_since_prior_order
    )) AS version_count
FROM incoming_orders GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'products', NULL, product_id, if(product_id IS NULL, 'NULL_KEY', 'REPEATED_KEY'), count(*),
    count(DISTINCT (product_name, aisle_id, department_id))
FROM incoming_products GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'order_items', order_id, product_id,
    if(order_id IS NULL OR product_id IS NULL, 'NULL_KEY', 'REPEATED_KEY'), count(*),
    count(DISTINCT (add_to_cart_order, reordered))
FROM incoming_items GROUP BY order_id, product_id
HAVING order_id IS NULL OR product_id IS NULL OR count(*) > 1

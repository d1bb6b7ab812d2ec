SELECT product_id, count(order_id) AS occurrences, count(DISTINCT order_id) AS distinct_orders,
    count(DISTINCT user_id) AS distinct_buyers, count(*) FILTER (reordered = 1) AS reordered_items,
    reordered_items / nullif(occurrences, 0) AS reorder_rate
FROM products LEFT JOIN standing_items USING (product_id) LEFT JOIN basket_orders USING (order_id)
GROUP BY product_id

SELECT user_id, eval_set, count(DISTINCT o.order_id) AS orders_observed,
    count(DISTINCT i.order_id) AS orders_with_items, nullif(count(i.order_id), 0) AS total_items,
    sum((reordered = 1)::INTEGER)::BIGINT AS reordered_items,
    nullif(count(DISTINCT product_id), 0) AS distinct_products,
    reordered_items / total_items AS reorder_rate
FROM merged_orders o LEFT JOIN merged_items i ON i.order_id = o.order_id AND item_set = eval_set
GROUP BY user_id, eval_set

SELECT eval_set, count(DISTINCT o.order_id) AS orders,
    count(DISTINCT i.order_id) AS orders_with_items, nullif(count(i.order_id), 0) AS total_items,
    if(orders_with_items > 0, count(DISTINCT i.order_id) FILTER (reordered = 1), NULL)
        AS orders_with_reorder,
    total_items / orders_with_items AS avg_items_per_eligible_order,
    orders_with_reorder / orders_with_items AS share_with_reorder
FROM basket_orders o LEFT JOIN standing_items i ON i.order_id = o.order_id AND item_set = eval_set
GROUP BY eval_set

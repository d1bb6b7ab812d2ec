SELECT *, reordered_items / nullif(items, 0) AS global_reorder_rate,
    items / nullif(eligible_orders, 0) AS avg_items_per_eligible_order
FROM (
    SELECT count(*) AS orders, (SELECT count(*) FROM standing_items) AS items,
        count(DISTINCT user_id) AS users, (SELECT count(*) FROM products) AS products,
        (SELECT count(*) FROM standing_items WHERE reordered = 1) AS reordered_items,
        count(*) FILTER (eval_set IN ('prior', 'train')) AS eligible_orders
    FROM basket_orders
)

SELECT parent, missing_id, count(*) FILTER (item_set = 'prior') AS prior_items,
    count(*) FILTER (item_set = 'train') AS train_items, in_standing
FROM (
    SELECT 'products' AS parent, product_id AS missing_id, item_set,
        EXISTS (FROM products WHERE product_id = i.product_id) AS in_standing
    FROM incoming_items i ANTI JOIN incoming_products USING (product_id)
    UNION ALL
    SELECT 'orders', order_id, item_set, EXISTS (FROM basket_orders WHERE order_id = i.order_id)
    FROM incoming_items i ANTI JOIN incoming_orders USING (order_id)
)
GROUP BY ALL

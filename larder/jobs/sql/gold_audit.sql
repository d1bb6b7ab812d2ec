SELECT unnest(['PREWRITE', 'POSTWRITE']) AS phase, *, item_rows AS basket_item_sum,
    reordered_items AS basket_reordered_sum, order_rows AS user_order_sum
FROM (
    SELECT (SELECT count(*) FROM products) AS product_rows,
        (SELECT count(*) FROM standing_items) AS item_rows,
        count(*) AS order_rows,
        count(DISTINCT (user_id, eval_set)) AS user_rows,
        count(*) FILTER (eval_set IN ('prior', 'train')) AS eligible_orders,
        (SELECT count(*) FROM standing_items WHERE reordered = 1) AS reordered_items
    FROM basket_orders
)

FROM (
    SELECT item_set, order_id, product_id, add_to_cart_order, reordered,
        CASE WHEN EXISTS (FROM incoming_orders WHERE order_id = i.order_id AND eval_set = item_set)
                THEN 'OK'
             WHEN EXISTS (FROM incoming_orders WHERE order_id = i.order_id) THEN 'WRONG_SET'
             ELSE 'NO_ORDER' END AS order_state,
        reordered IS NULL OR reordered NOT IN (0, 1) AS bad_reordered
    FROM incoming_items i
)
WHERE order_state != 'OK' OR bad_reordered

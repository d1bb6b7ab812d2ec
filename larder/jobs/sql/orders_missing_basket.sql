SELECT order_id, user_id, eval_set, order_number
FROM incoming_orders ANTI JOIN incoming_items USING (order_id)
WHERE eval_set IN ('prior', 'train')

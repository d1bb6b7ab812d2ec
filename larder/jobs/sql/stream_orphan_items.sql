SELECT order_id, product_id, _ingested_at,
    if(order_ingested_at IS NULL, 'NO_ORDER', 'LATE_ORDER') AS finding, order_ingested_at
FROM incoming_prior LEFT JOIN (
    SELECT order_id, min(_ingested_at) AS order_ingested_at
    FROM incoming_orders WHERE eval_set = 'prior' GROUP BY ALL
) USING (order_id)
WHERE order_ingested_at IS NULL OR order_ingested_at > _ingested_at + INTERVAL 24 HOUR

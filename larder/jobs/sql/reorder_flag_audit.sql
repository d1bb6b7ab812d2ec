WITH usable AS (
    FROM (SELECT DISTINCT order_id, user_id, order_number FROM incoming_orders)
    QUALIFY count(*) OVER (PARTITION BY order_id) = 1
        AND user_id IS NOT NULL AND order_number IS NOT NULL
)
SELECT DISTINCT order_id, product_id, user_id, order_number,
    (rank() OVER (PARTITION BY user_id, product_id ORDER BY order_number) > 1)::INTEGER
        AS expected_reordered
FROM incoming_items JOIN usable USING (order_id)
WHERE product_id IS NOT NULL
QUALIFY reordered IN (0, 1) AND reordered != expected_reordered

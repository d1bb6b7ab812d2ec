WITH order_facts AS (
    SELECT user_id, eval_set, n, r FROM incoming_orders LEFT JOIN (
        SELECT order_id, count(*) AS n, sum(reordered) AS r FROM incoming_items GROUP BY ALL
    ) USING (order_id)
),
user_facts AS (SELECT user_id, eval_set, sum(n) AS n, sum(r) AS r FROM order_facts GROUP BY ALL)
SELECT 'item_domain' AS check_name, count(*) AS checked_rows, count(*) FILTER (
    (reordered IN (0, 1) AND add_to_cart_order >= 1 AND eval_set IN ('prior', 'train')) IS NOT TRUE
) AS failed_rows
FROM incoming_items JOIN incoming_orders USING (order_id)
UNION ALL SELECT 'eligible_basket', count(*), count(*) FILTER ((r BETWEEN 0 AND n) IS NOT TRUE)
FROM order_facts WHERE eval_set IN ('prior', 'train')
UNION ALL SELECT 'eligible_user', count(*), count(*) FILTER ((r BETWEEN 0 AND n) IS NOT TRUE)
FROM user_facts WHERE eval_set IN ('prior', 'train')
UNION ALL SELECT 'test_basket', count(*), count(n) FROM order_facts WHERE eval_set = 'test'
UNION ALL SELECT 'test_user', count(*), count(n) FROM user_facts WHERE eval_set = 'test'

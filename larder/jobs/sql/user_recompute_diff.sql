WITH claims AS (
    SELECT delivery, user_id, eval_set, eval_set AS item_set, order_id, count(*) AS copies
    FROM judged_orders
    WHERE eval_set IN ('prior', 'train', 'test')
        AND user_id IN (SELECT user_id FROM basket_orders INTERSECT SELECT user_id FROM incoming_orders)
    GROUP BY ALL
),
measures AS (
    FROM (SELECT delivery, user_id, eval_set, sum(copies)::BIGINT AS n_orders FROM claims GROUP BY ALL)
    LEFT JOIN (
        SELECT delivery, user_id, eval_set, count(*) AS n_items,
            count(DISTINCT product_id) AS n_products
        FROM claims JOIN judged_items USING (delivery, item_set, order_id) GROUP BY ALL
    ) USING (delivery, user_id, eval_set)
)
SELECT user_id, eval_set,
    s.n_orders AS published_orders, s.n_items AS published_items, s.n_products AS published_products,
    i.n_orders AS recomputed_orders, i.n_items AS recomputed_items,
    i.n_products AS recomputed_products
FROM (FROM measures WHERE delivery = 'standing') s
FULL JOIN (FROM measures WHERE delivery = 'incoming') i USING (user_id, eval_set)
WHERE s.n_orders IS DISTINCT FROM i.n_orders OR s.n_items IS DISTINCT FROM i.n_items
    OR s.n_products IS DISTINCT FROM i.n_products

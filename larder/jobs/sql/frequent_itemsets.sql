WITH RECURSIVE lines AS MATERIALIZED (
    SELECT DISTINCT order_id, product_id, count(DISTINCT order_id) OVER () AS n FROM standing_items
),
held(order_id, product_ids, n) AS (
    SELECT order_id, [product_id], n FROM lines
    QUALIFY count(*) OVER (PARTITION BY product_id) >= greatest(20, n / 500)
    UNION ALL
    SELECT held.order_id, product_ids || [product_id], held.n
    FROM held JOIN lines ON lines.order_id = held.order_id AND product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= greatest(20, held.n / 500)
)
SELECT product_ids, len(product_ids)::INTEGER AS set_size, count(*) AS orders,
    count(*) / n AS support
FROM held GROUP BY product_ids, n

FROM (
    SELECT order_id, count(*) AS published_items,
        count(*) FILTER (reordered = 1) AS published_reordered
    FROM standing_items SEMI JOIN incoming_orders USING (order_id) GROUP BY ALL
) LEFT JOIN (
    SELECT order_id, count(*) AS recomputed_items,
        count(*) FILTER (reordered = 1) AS recomputed_reordered
    FROM incoming_items GROUP BY ALL
) USING (order_id)
WHERE published_items IS DISTINCT FROM recomputed_items
    OR published_reordered IS DISTINCT FROM recomputed_reordered

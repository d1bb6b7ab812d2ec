SELECT DISTINCT item_count, count(*) OVER (PARTITION BY item_count) AS orders,
    count(*) OVER (PARTITION BY item_count) / count(*) OVER () AS share,
    cume_dist() OVER (ORDER BY item_count) AS cumulative_share
FROM (SELECT count(*) AS item_count FROM standing_items GROUP BY order_id)

SELECT order_id, item_set, count(*) AS item_count,
    count(*) FILTER (reordered = 1) AS reordered_item_count, origin
FROM merged_items GROUP BY ALL

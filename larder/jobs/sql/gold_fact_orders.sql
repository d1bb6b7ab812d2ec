SELECT * EXCLUDE (_ingested_at, _source_file, _batch_id),
    reordered_item_count > 0 AS has_reordered_item, eval_set != 'test' AS items_available
FROM basket_orders LEFT JOIN (
    SELECT order_id, count(*) AS item_count, sum(reordered)::BIGINT AS reordered_item_count
    FROM standing_items GROUP BY ALL
) USING (order_id)

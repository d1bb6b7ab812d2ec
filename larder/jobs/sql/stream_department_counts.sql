SELECT department_id, count(*) AS occurrences, count(*) FILTER (reordered = 1) AS reordered_items,
    reordered_items / occurrences AS reorder_rate
FROM judged_items LEFT JOIN products USING (product_id)
WHERE delivery = 'incoming' AND len(failed) = 0 GROUP BY department_id

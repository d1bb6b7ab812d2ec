SELECT item_set, coalesce(array_to_string(failed, ','), '') AS failed_rules,
    if(len(failed) = 0, 'staging', 'quarantine') AS destination, count(*) AS row_count
FROM judged_items WHERE delivery = 'incoming' GROUP BY ALL

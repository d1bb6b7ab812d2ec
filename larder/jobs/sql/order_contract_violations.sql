SELECT * EXCLUDE (_ingested_at, _source_file, _batch_id), order_id IS NULL AS null_key,
    count(order_id) OVER (PARTITION BY order_id) > 1 AS repeated_key, user_id IS NULL AS null_user,
    eval_set IS NULL OR eval_set NOT IN ('prior', 'train', 'test') AS bad_eval_set
FROM incoming_orders
QUALIFY null_key OR repeated_key OR null_user OR bad_eval_set

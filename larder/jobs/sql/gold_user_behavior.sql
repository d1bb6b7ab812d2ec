SELECT user_id, eval_set, orders_observed, orders_with_items, total_items, reordered_items,
    days_since_prior_sum, days_since_prior_count, distinct_products,
    reordered_items / total_items AS reorder_rate,
    total_items / nullif(orders_with_items, 0) AS avg_items_per_eligible_order,
    days_since_prior_sum / nullif(days_since_prior_count, 0) AS avg_days_since_prior_order
FROM (
    SELECT user_id, eval_set, count(*) AS orders_observed,
        count(*) FILTER (eval_set != 'test') AS orders_with_items,
        sum(days_since_prior_order) AS days_since_prior_sum,
        count(days_since_prior_order) AS days_since_prior_count
    FROM basket_orders GROUP BY ALL
) LEFT JOIN (
    SELECT user_id, eval_set, count(*) AS total_items, sum(reordered)::BIGINT AS reordered_items,
        count(DISTINCT product_id) AS distinct_products
    FROM standing_items JOIN basket_orders USING (order_id) GROUP BY ALL
) USING (user_id, eval_set)

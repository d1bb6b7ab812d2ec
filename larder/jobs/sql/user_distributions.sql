WITH measures AS (
    SELECT unnest(['orders_observed', 'distinct_products', 'reorder_rate_tenths']) AS measure,
        unnest([
            count(DISTINCT order_id),
            nullif(count(DISTINCT product_id), 0),
            10 * count(*) FILTER (reordered = 1) // nullif(count(product_id), 0)
        ]) AS measure_value
    FROM basket_orders LEFT JOIN order_products_prior USING (order_id)
    WHERE eval_set = 'prior' GROUP BY user_id
)
SELECT measure, measure_value, count(*) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY measure) AS share
FROM measures WHERE measure_value IS NOT NULL GROUP BY measure, measure_value

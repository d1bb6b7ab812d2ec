WITH scoped AS (
    SELECT unnest([item_set, 'all']) AS scope, user_id, product_id, reordered
    FROM standing_items JOIN basket_orders USING (order_id)
),
user_rates AS (
    SELECT scope, avg((reordered = 1)::INTEGER) AS own_rate FROM scoped GROUP BY scope, user_id
)
SELECT scope, count(DISTINCT user_id) AS users, count(DISTINCT product_id) AS distinct_products,
    count(product_id) AS total_items, count(*) FILTER (reordered = 1) AS reordered_items,
    reordered_items / nullif(total_items, 0) AS weighted_rate,
    (SELECT avg(own_rate) FROM user_rates u WHERE u.scope = scopes.scope) AS mean_user_rate
FROM unnest(['prior', 'train', 'all']) scopes(scope) LEFT JOIN scoped USING (scope)
GROUP BY scope

SELECT factor, factor_value, count(*) AS occurrences,
    count(*) FILTER (reordered = 1) AS reordered_items, reordered_items / occurrences AS reorder_rate
FROM (
    SELECT unnest(['add_to_cart_order', 'order_number', 'days_since_prior_order']) AS factor,
        unnest([add_to_cart_order, order_number, days_since_prior_order]) AS factor_value, reordered
    FROM standing_items JOIN basket_orders USING (order_id)
)
GROUP BY factor, factor_value

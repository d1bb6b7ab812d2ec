WITH cells AS (
    SELECT delivery, 'orders' AS dataset,
        unnest(['eval_set', 'order_dow', 'order_hour_of_day', 'days_since_prior_order']) AS column_name,
        unnest([eval_set, order_dow::TEXT, order_hour_of_day::TEXT,
                (days_since_prior_order + 0)::TEXT]) AS content
    FROM judged_orders
    UNION ALL
    SELECT delivery, 'products', unnest(['aisle_id', 'department_id']),
        unnest([aisle_id, department_id])::TEXT
    FROM judged_products
    UNION ALL
    SELECT delivery, dataset, unnest(['product_id', 'add_to_cart_order', 'reordered']),
        unnest([product_id, add_to_cart_order, reordered])::TEXT
    FROM judged_items
),
counts AS (
    SELECT dataset, column_name,
        count(*) FILTER (delivery = 'standing') AS earlier,
        count(*) FILTER (delivery = 'incoming') AS later
    FROM cells GROUP BY dataset, column_name, content
),
shares AS (
    SELECT *, earlier / nullif(sum(earlier) OVER own, 0) AS earlier_share,
        later / nullif(sum(later) OVER own, 0) AS later_share
    FROM counts WINDOW own AS (PARTITION BY dataset, column_name)
)
SELECT dataset, column_name, sum(abs(earlier_share - later_share)) / 2 AS distance,
    count(*) FILTER (earlier = 0) AS new_values,
    coalesce(sum(later_share) FILTER (earlier = 0), 0) AS new_share
FROM shares GROUP BY dataset, column_name

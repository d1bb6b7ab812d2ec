WITH visits AS (
    SELECT order_id, user_id, count(*) OVER (PARTITION BY user_id) AS all_visits,
        row_number() OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS visit
    FROM basket_orders WHERE eval_set = 'prior'
),
bought AS (
    SELECT *, visit - row_number() OVER (PARTITION BY user_id, product_id ORDER BY visit) AS run
    FROM order_products_prior JOIN visits USING (order_id)
)
SELECT user_id, product_id, count(*) AS times_bought, min(visit) AS first_order,
    max(visit) AS last_order, all_visits - max(visit) AS orders_since_last,
    count(*) / all_visits AS order_share, max(streak) AS longest_streak,
    avg(add_to_cart_order) AS avg_cart_position
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, product_id, run) AS streak FROM bought)
GROUP BY user_id, product_id, all_visits

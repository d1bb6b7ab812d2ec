SELECT product_a, product_b, pair_orders, pair_orders / n AS support,
    pair_orders / baskets_a AS confidence_a_to_b, pair_orders / baskets_b AS confidence_b_to_a,
    pair_orders * n / (baskets_a * baskets_b) AS lift
FROM (SELECT *, (SELECT count(DISTINCT order_id) FROM standing_items) AS n FROM shared_baskets)
WHERE pair_orders >= 20

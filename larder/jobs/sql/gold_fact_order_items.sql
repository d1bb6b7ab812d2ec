SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
    days_since_prior_order, product_id, add_to_cart_order, reordered, 1::BIGINT AS item_count
FROM standing_items JOIN basket_orders USING (order_id)

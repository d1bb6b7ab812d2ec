SELECT row_number() OVER (ORDER BY count(DISTINCT order_id) DESC, product_id)::INTEGER AS place,
    product_id, product_name, count(DISTINCT order_id) AS orders
FROM standing_items JOIN products USING (product_id)
GROUP BY product_id, product_name QUALIFY place <= 10

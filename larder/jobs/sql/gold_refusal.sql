WITH faults AS (FROM gold_faults WHERE delivery = 'incoming')
SELECT check_name, count(delivery) AS failed_rows,
    EXISTS (FROM faults) OR NOT EXISTS (FROM incoming_items) AS refused
FROM unnest([
    'orders_key', 'products_key', 'aisles_key', 'departments_key', 'items_key', 'product_aisle',
    'product_department', 'order_fields', 'item_reordered', 'item_order', 'item_product',
    'order_basket'
]) checks(check_name)
LEFT JOIN faults USING (check_name)
GROUP BY check_name

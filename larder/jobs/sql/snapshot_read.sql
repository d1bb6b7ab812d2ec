SELECT 'pinned' AS reader, product_id, product_name, aisle_id, department_id FROM products
UNION ALL SELECT 'latest', product_id, product_name, aisle_id, department_id FROM incoming_products

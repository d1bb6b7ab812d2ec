SELECT product_id, product_name, aisle_id, aisle, department_id, department
FROM products LEFT JOIN aisles USING (aisle_id) LEFT JOIN departments USING (department_id)

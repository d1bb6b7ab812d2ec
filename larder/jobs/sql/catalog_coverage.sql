SELECT department_id, aisle_id, department, aisle, count(*) AS listed_products,
    count(*) FILTER (product_id IN (SELECT product_id FROM standing_items)) AS sold_products,
    count(*) FILTER (product_id IN (SELECT product_id FROM standing_items)) / count(*) AS sold_share
FROM products LEFT JOIN aisles USING (aisle_id) LEFT JOIN departments USING (department_id)
GROUP BY department_id, aisle_id, department, aisle

FROM (
    SELECT product_id, product_name, aisle_id, department_id,
        NOT EXISTS (FROM aisles WHERE aisle_id = p.aisle_id) AS missing_aisle,
        NOT EXISTS (FROM departments WHERE department_id = p.department_id) AS missing_department
    FROM incoming_products p
)
WHERE missing_aisle OR missing_department

WITH named AS (
    SELECT delivery, product_id, unnest(['product_name', 'aisle', 'department']) AS attribute,
        unnest([product_name, aisle, department]) AS title
    FROM judged_products LEFT JOIN aisles USING (aisle_id) LEFT JOIN departments USING (department_id)
)
SELECT DISTINCT product_id, attribute, s.title AS published_label, i.title AS expected_label
FROM named s JOIN named i USING (product_id, attribute)
WHERE s.delivery = 'standing' AND i.delivery = 'incoming' AND s.title IS DISTINCT FROM i.title

WITH versions AS (
    SELECT DISTINCT product_id, product_name, aisle_id, department_id
    FROM judged_products WHERE delivery = 'incoming' AND len(failed) = 0
    QUALIFY _ingested_at = max(_ingested_at) OVER (PARTITION BY product_id)
),
agreed AS (FROM versions QUALIFY count(*) OVER (PARTITION BY product_id) = 1),
published AS (SELECT product_id, product_name, aisle_id, department_id FROM products),
changed AS (FROM agreed EXCEPT FROM published)
SELECT *, if(product_id IN (SELECT product_id FROM published), 'UPDATED', 'INSERTED') AS action
FROM changed
UNION ALL
SELECT *, if(product_id IN (SELECT product_id FROM incoming_products), 'UNCHANGED', 'DELETED')
FROM published ANTI JOIN changed USING (product_id)

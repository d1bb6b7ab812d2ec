WITH versions AS (
    SELECT DISTINCT product_id, product_name, aisle_id, department_id, _ingested_at AS valid_from
    FROM judged_products WHERE len(failed) = 0
),
agreed AS (FROM versions QUALIFY count(*) OVER (PARTITION BY product_id, valid_from) = 1),
changed AS (
    FROM agreed
    WINDOW loads AS (PARTITION BY product_id ORDER BY valid_from)
    QUALIFY product_name IS DISTINCT FROM lag(product_name) OVER loads
        OR aisle_id != lag(aisle_id) OVER loads OR department_id != lag(department_id) OVER loads
)
SELECT *, coalesce(
    lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from),
    if(product_id IN (SELECT product_id FROM incoming_products), NULL,
       greatest(valid_from, (SELECT max(_ingested_at) FROM incoming_products)))
) AS valid_to
FROM changed

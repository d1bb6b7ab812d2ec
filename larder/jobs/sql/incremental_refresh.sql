WITH product_versions AS (
    SELECT DISTINCT product_id, product_name, aisle_id, department_id
    FROM judged_products SEMI JOIN aisles USING (aisle_id) SEMI JOIN departments USING (department_id)
    WHERE delivery = 'incoming' AND len(failed) = 0
    QUALIFY _ingested_at = max(_ingested_at) OVER (PARTITION BY product_id)
),
agreed AS (FROM product_versions QUALIFY count(*) OVER (PARTITION BY product_id) = 1),
offered AS (FROM agreed UNION ALL BY NAME FROM products ANTI JOIN agreed USING (product_id)),
new_items AS (
    FROM merged_items i SEMI JOIN offered USING (product_id)
    SEMI JOIN merged_orders o ON o.order_id = i.order_id AND eval_set = item_set
),
-- Each of these holds the table before the merge, with is_new false, and after it.
all_items AS (
    SELECT false AS is_new, * FROM standing_items
    UNION ALL BY NAME SELECT true AS is_new, * FROM new_items
),
all_orders AS (
    SELECT *, struct_pack(
        user_id, eval_set, order_number, order_dow, order_hour_of_day,
        days := days_since_prior_order + 0.0::DOUBLE
    )::VARCHAR AS context
    FROM (
        SELECT false AS is_new, * FROM basket_orders
        UNION ALL BY NAME SELECT true AS is_new, * FROM merged_orders
        WHERE eval_set = 'test' OR order_id IN (SELECT order_id FROM new_items)
    )
),
all_products AS (
    SELECT false AS is_new, * FROM products
    UNION ALL BY NAME SELECT true AS is_new, * FROM offered
    WHERE product_id IN (SELECT product_id FROM incoming_products UNION SELECT product_id FROM new_items)
),
users AS (
    FROM (
        SELECT is_new, user_id, eval_set, count(*) AS order_rows,
            round(sum(days_since_prior_order), 6) AS days, count(days_since_prior_order) AS intervals
        FROM all_orders GROUP BY ALL
    ) LEFT JOIN (
        SELECT is_new, user_id, eval_set,
            [count(*), sum(reordered), count(DISTINCT product_id)] AS item_measures
        FROM all_items JOIN all_orders USING (is_new, order_id) GROUP BY is_new, user_id, eval_set
    ) USING (is_new, user_id, eval_set)
),
versions(table_name, is_new, row_key, content) AS (
    SELECT 'orders', is_new, order_id::VARCHAR, context FROM all_orders
    UNION ALL SELECT unnest(['products', 'gold_dim_product']), is_new, product_id,
        concat_ws('/', aisle_id, department_id, product_name)
    FROM all_products
    UNION ALL SELECT dataset, delivery = 'incoming', id, '' FROM judged_categories
    UNION ALL SELECT 'order_products_' || item_set, is_new, order_id || '/' || product_id,
        add_to_cart_order || '/' || reordered
    FROM all_items
    UNION ALL SELECT 'gold_fact_order_items', is_new, order_id || '/' || product_id,
        add_to_cart_order || '/' || reordered || context
    FROM all_items JOIN all_orders USING (is_new, order_id)
    UNION ALL SELECT 'gold_fact_orders', is_new, order_id,
        concat_ws('/', context, count(product_id), sum(reordered))
    FROM all_orders LEFT JOIN all_items USING (is_new, order_id) GROUP BY is_new, order_id, context
    UNION ALL SELECT 'gold_user_behavior', is_new, user_id || eval_set,
        concat_ws('/', order_rows, days, intervals, item_measures::VARCHAR)
    FROM users
)
SELECT if(table_name LIKE 'gold%', 'gold', 'silver') AS layer, table_name,
    count(*) FILTER (earlier IS NULL) AS inserted_rows,
    count(*) FILTER (later IS NULL) AS deleted_rows,
    count(*) FILTER (earlier != later) AS updated_rows,
    count(*) FILTER (earlier = later) AS unchanged_rows
FROM (
    SELECT table_name, min(content) FILTER (NOT is_new) AS earlier,
        min(content) FILTER (is_new) AS later
    FROM versions GROUP BY table_name, row_key
)
GROUP BY table_name

-- Views that the statements in this folder share. They are written from the rules in prose, in the
-- most direct way, and share no code with the Spark jobs that are compared with them.
WITH
standing_items AS (
    SELECT 'prior' AS item_set, * FROM order_products_prior
    UNION ALL SELECT 'train', * FROM order_products_train
),
incoming_items AS (
    SELECT 'prior' AS item_set, * FROM incoming_prior
    UNION ALL SELECT 'train', * FROM incoming_train
),
dataset_files(place, dataset, file_name, column_names, column_types) AS (VALUES
    (1, 'orders', 'orders.csv',
        ['order_id', 'user_id', 'eval_set', 'order_number', 'order_dow', 'order_hour_of_day',
         'days_since_prior_order'],
        ['bigint', 'bigint', 'text', 'int', 'int', 'int', 'double']),
    (2, 'products', 'products.csv',
        ['product_id', 'product_name', 'aisle_id', 'department_id'],
        ['bigint', 'text', 'bigint', 'bigint']),
    (3, 'aisles', 'aisles.csv', ['aisle_id', 'aisle'], ['bigint', 'text']),
    (4, 'departments', 'departments.csv', ['department_id', 'department'], ['bigint', 'text']),
    (5, 'order_products_prior', 'order_products__prior.csv',
        ['order_id', 'product_id', 'add_to_cart_order', 'reordered'],
        ['bigint', 'bigint', 'int', 'int']),
    (6, 'order_products_train', 'order_products__train.csv',
        ['order_id', 'product_id', 'add_to_cart_order', 'reordered'],
        ['bigint', 'bigint', 'int', 'int'])
),
-- Lines of the six known files. Commas inside quotes are masked while the line is split.
source_lines AS (
    SELECT *,
        line_id = min(line_id) OVER (PARTITION BY drop_name, file_name) AS is_header,
        [nullif(replace(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), chr(1), ','), '')
         FOR f IN string_split(array_to_string(
            [if(i % 2 = 0, replace(part, ',', chr(1)), part)
             FOR part, i IN string_split(line_text, '"')], '"'), ',')] AS fields
    FROM csv_lines JOIN dataset_files USING (file_name)
),
source_records AS (
    SELECT *,
        if(len(fields) = len(column_names), [column_names[i] FOR f, i IN fields IF NOT CASE
            WHEN f IS NULL OR column_types[i] = 'text' THEN true
            WHEN column_types[i] = 'double' THEN regexp_full_match(f, '[+-]?[0-9]+(\.[0-9]+)?')
            WHEN NOT regexp_full_match(f, '[+-]?[0-9]+') THEN false
            WHEN column_types[i] = 'int' THEN try_cast(f AS INTEGER) IS NOT NULL
            ELSE try_cast(f AS BIGINT) IS NOT NULL END][1], NULL) AS column_name,
        CASE WHEN len(fields) != len(column_names) THEN 'FIELD_COUNT'
             WHEN column_name IS NOT NULL THEN 'BAD_NUMBER' END AS problem
    FROM source_lines WHERE NOT is_header AND trim(line_text, ' ') != ''
),
source_files AS (
    SELECT drop_name, place, dataset, file_name,
        CASE WHEN header IS NULL THEN 'MISSING'
             WHEN header IS NOT DISTINCT FROM column_names THEN 'OK'
             ELSE 'BAD_HEADER' END AS status,
        coalesce(records, 0) AS records, coalesce(malformed, 0) AS malformed
    FROM (SELECT DISTINCT drop_name, unnest(range(1, 7)) AS place FROM csv_lines)
    JOIN dataset_files USING (place)
    LEFT JOIN (
        SELECT drop_name, place, [lower(f) FOR f IN fields] AS header
        FROM source_lines WHERE is_header
    ) USING (drop_name, place)
    LEFT JOIN (
        SELECT drop_name, place, count(*) AS records, count(problem) AS malformed
        FROM source_records GROUP BY ALL
    ) USING (drop_name, place)
),
-- Both deliveries, each row with the rules it fails. A condition that is null counts as failed.
judged_orders AS (
    SELECT *, [r FOR r IN [
        if(order_id IS NOT NULL, NULL, 'order_id_not_null'),
        if(order_id > 0, NULL, 'order_id_positive'),
        if(user_id IS NOT NULL, NULL, 'user_id_not_null'),
        if(user_id > 0, NULL, 'user_id_positive'),
        if(eval_set IN ('prior', 'train', 'test'), NULL, 'eval_set_allowed'),
        if(order_number >= 1, NULL, 'order_number_min'),
        if(order_dow BETWEEN 0 AND 6, NULL, 'order_dow_range'),
        if(order_hour_of_day BETWEEN 0 AND 23, NULL, 'order_hour_range'),
        if(days_since_prior_order < 0, 'days_since_prior_order_nonnegative', NULL)
    ] IF r IS NOT NULL] AS failed
    FROM (SELECT 'standing' AS delivery, * FROM basket_orders
          UNION ALL SELECT 'incoming', * FROM incoming_orders)
),
judged_products AS (
    SELECT *, [r FOR r IN [
        if(product_id IS NOT NULL, NULL, 'product_id_not_null'),
        if(product_id > 0, NULL, 'product_id_positive'),
        if(product_name IS NOT NULL, NULL, 'product_name_not_null'),
        if(trim(product_name, ' ') != '', NULL, 'product_name_not_blank'),
        if(aisle_id > 0, NULL, 'aisle_id_positive'),
        if(department_id > 0, NULL, 'department_id_positive')
    ] IF r IS NOT NULL] AS failed
    FROM (SELECT 'standing' AS delivery, * FROM products
          UNION ALL SELECT 'incoming', * FROM incoming_products)
),
judged_categories AS (
    SELECT unnest(['standing', 'incoming']) AS delivery, kind || 's' AS dataset, id, [r FOR r IN [
        if(id IS NOT NULL, NULL, kind || '_id_not_null'),
        if(id > 0, NULL, kind || '_id_positive'),
        if(title IS NOT NULL, NULL, kind || '_not_null'),
        if(trim(title, ' ') != '', NULL, kind || '_not_blank')
    ] IF r IS NOT NULL] AS failed
    FROM (SELECT 'aisle' AS kind, aisle_id AS id, aisle AS title FROM aisles
          UNION ALL SELECT 'department', department_id, department FROM departments)
),
judged_items AS (
    SELECT *, 'order_products_' || item_set AS dataset, [r FOR r IN [
        if(order_id IS NOT NULL, NULL, 'order_id_not_null'),
        if(order_id > 0, NULL, 'order_id_positive'),
        if(product_id IS NOT NULL, NULL, 'product_id_not_null'),
        if(product_id > 0, NULL, 'product_id_positive'),
        if(add_to_cart_order >= 1, NULL, 'add_to_cart_order_min'),
        if(reordered IN (0, 1), NULL, 'reordered_allowed')
    ] IF r IS NOT NULL] AS failed
    FROM (SELECT 'standing' AS delivery, * FROM standing_items
          UNION ALL SELECT 'incoming', * FROM incoming_items)
),
-- Every row of both deliveries with its failed rules and the table checks that it breaks.
judged_rows AS (
    SELECT delivery, 'orders' AS dataset, _batch_id, _ingested_at, failed,
        [if(count(*) OVER (PARTITION BY delivery, order_id) > 1, 'primary_key_unique', '')] AS broken
    FROM judged_orders
    UNION ALL
    SELECT delivery, 'products', _batch_id, _ingested_at, failed, [
        if(aisle_id IN (SELECT aisle_id FROM aisles), '', 'aisle_exists'),
        if(department_id IN (SELECT department_id FROM departments), '', 'department_exists'),
        if(count(*) OVER (PARTITION BY delivery, product_id) > 1, 'primary_key_unique', '')]
    FROM judged_products
    UNION ALL
    SELECT delivery, dataset, NULL, NULL, failed,
        [if(count(*) OVER (PARTITION BY delivery, dataset, id) > 1, 'primary_key_unique', '')]
    FROM judged_categories
    UNION ALL
    SELECT delivery, dataset, _batch_id, _ingested_at, failed, [
        if(listed, '', 'product_exists'),
        if(order_sets IS NOT NULL, '', 'order_exists'),
        if(list_contains(order_sets, item_set), '', 'order_eval_set_matches'),
        if(count(*) OVER (PARTITION BY delivery, dataset, order_id, product_id) > 1,
           'primary_key_unique', '')]
    FROM judged_items
    LEFT JOIN (SELECT DISTINCT delivery, product_id, true AS listed FROM judged_products)
        USING (delivery, product_id)
    LEFT JOIN (
        SELECT delivery, order_id, list(DISTINCT eval_set) AS order_sets
        FROM judged_orders GROUP BY ALL
    ) USING (delivery, order_id)
),
delivered_datasets AS (
    SELECT unnest(['standing', 'incoming']) AS delivery, dataset FROM dataset_files
),
row_summaries AS (
    SELECT delivery, dataset, count(failed) AS total_rows,
        count(*) FILTER (len(failed) = 0) AS valid_rows,
        count(*) FILTER (len(failed) > 0) AS invalid_rows,
        invalid_rows / greatest(total_rows, 1) AS error_rate, 0::BIGINT AS warning_rows
    FROM delivered_datasets LEFT JOIN judged_rows USING (delivery, dataset)
    GROUP BY delivery, dataset
),
check_results AS (
    SELECT delivery, dataset, place, check_name,
        count(*) FILTER (list_contains(broken, check_name)) AS failed_rows,
        count(broken) AS total_rows
    FROM delivered_datasets
    JOIN (VALUES
        (1, 'products', 'aisle_exists'), (2, 'products', 'department_exists'),
        (3, 'order_products%', 'product_exists'), (4, 'order_products%', 'order_exists'),
        (5, 'order_products%', 'order_eval_set_matches'), (6, '%', 'primary_key_unique')
    ) checks(place, applies_to, check_name) ON dataset LIKE applies_to
    LEFT JOIN judged_rows USING (delivery, dataset)
    GROUP BY ALL
),
gates AS (
    SELECT *,
        CASE WHEN len(failed_checks) > 0 OR error_rate > 0.01 THEN 'BLOCKED'
             WHEN invalid_rows > 0 OR total_rows = 0 THEN 'NEEDS_REVIEW'
             ELSE 'APPROVED' END AS status
    FROM row_summaries JOIN (
        SELECT delivery, dataset,
            coalesce(list(check_name ORDER BY place) FILTER (failed_rows > 0), []) AS failed_checks
        FROM check_results GROUP BY ALL
    ) USING (delivery, dataset)
),
-- One row for each source row and Gold precondition that it breaks.
gold_faults(delivery, check_name) AS (
    SELECT delivery, 'orders_key' FROM judged_orders
    QUALIFY order_id IS NULL OR count(*) OVER (PARTITION BY delivery, order_id) > 1
    UNION ALL SELECT delivery, 'products_key' FROM judged_products
    QUALIFY product_id IS NULL OR count(*) OVER (PARTITION BY delivery, product_id) > 1
    UNION ALL SELECT delivery, dataset || '_key' FROM judged_categories
    QUALIFY id IS NULL OR count(*) OVER (PARTITION BY delivery, dataset, id) > 1
    UNION ALL SELECT delivery, 'items_key' FROM judged_items
    QUALIFY order_id IS NULL OR product_id IS NULL
        OR count(*) OVER (PARTITION BY delivery, order_id, product_id) > 1
    UNION ALL SELECT delivery, 'product_aisle' FROM judged_products ANTI JOIN aisles USING (aisle_id)
    UNION ALL SELECT delivery, 'product_department'
    FROM judged_products ANTI JOIN departments USING (department_id)
    UNION ALL SELECT delivery, 'order_fields' FROM judged_orders
    WHERE list_has_any(failed, ['user_id_not_null', 'eval_set_allowed'])
    UNION ALL SELECT delivery, 'item_reordered' FROM judged_items
    WHERE list_contains(failed, 'reordered_allowed')
    UNION ALL SELECT i.delivery, 'item_order' FROM judged_items i ANTI JOIN judged_orders o
    ON o.delivery = i.delivery AND o.order_id = i.order_id AND o.eval_set = i.item_set
    UNION ALL SELECT delivery, 'item_product'
    FROM judged_items ANTI JOIN judged_products USING (delivery, product_id)
    UNION ALL SELECT delivery, 'order_basket'
    FROM judged_orders ANTI JOIN judged_items USING (delivery, order_id)
    WHERE eval_set IN ('prior', 'train')
),
gold_sizes(place, table_name, row_count) AS (
    SELECT 1, 'gold_dim_product', count(*) FROM products
    UNION ALL SELECT 2, 'gold_fact_order_items', count(*) FROM standing_items
    UNION ALL SELECT 3, 'gold_fact_orders', count(*) FROM basket_orders
    UNION ALL SELECT 4, 'gold_user_behavior', count(DISTINCT (user_id, eval_set)) FROM basket_orders
),
judged_requests AS (
    SELECT *, CASE
        WHEN dataset IS NULL OR regexp_full_match(dataset, '[\s\x0b\x1c-\x1f\x85\p{Z}]*')
            THEN 'blank_dataset'
        WHEN (total_rows >= 0 AND valid_rows >= 0 AND invalid_rows >= 0 AND warning_rows >= 0)
            IS NOT TRUE THEN 'bad_count'
        WHEN total_rows != valid_rows::HUGEINT + invalid_rows OR warning_rows > total_rows
            THEN 'inconsistent_counts'
        WHEN error_rate IS NULL OR NOT isfinite(error_rate)
            OR abs(error_rate - true_rate) > 1e-9 * greatest(abs(error_rate), true_rate)
            THEN 'wrong_rate'
        WHEN len([c FOR c IN checks IF c.dataset IS DISTINCT FROM dataset]) > 0 THEN 'foreign_check'
        WHEN list_unique([[c.check_type, c.check_name] FOR c IN checks]) < len(checks)
            THEN 'repeated_check'
        WHEN len([c FOR c IN checks IF (
            c.check_type IN ('ROW_RULE', 'REFERENTIAL_INTEGRITY', 'UNIQUENESS')
            AND c.severity IN ('ERROR', 'WARNING') AND c.status IN ('PASS', 'FAIL')
        ) IS NOT TRUE]) > 0 THEN 'bad_check' END AS fault
    FROM (SELECT *, if(total_rows > 0, invalid_rows / total_rows, 0) AS true_rate FROM gate_requests)
),
shared_baskets AS (
    WITH lines AS (SELECT DISTINCT order_id, product_id FROM standing_items),
    sized AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM lines)
    SELECT a.product_id AS product_a, b.product_id AS product_b,
        a.baskets AS baskets_a, b.baskets AS baskets_b, count(*) AS pair_orders
    FROM sized a JOIN sized b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
),
merged_orders AS (
    WITH versions AS (
        SELECT DISTINCT * EXCLUDE (delivery, failed, _ingested_at, _source_file, _batch_id)
        FROM judged_orders WHERE delivery = 'incoming' AND len(failed) = 0
        QUALIFY _ingested_at = max(_ingested_at) OVER (PARTITION BY order_id)
    ),
    agreed AS (FROM versions QUALIFY count(*) OVER (PARTITION BY order_id) = 1),
    published AS (SELECT * EXCLUDE (_ingested_at, _source_file, _batch_id) FROM basket_orders),
    changed AS (FROM agreed EXCEPT FROM published)
    SELECT *, if(order_id IN (SELECT order_id FROM published), 'UPDATED', 'INSERTED') AS action
    FROM changed
    UNION ALL SELECT *, 'UNCHANGED' FROM published ANTI JOIN changed USING (order_id)
),
merged_items AS (
    WITH accepted AS (
        SELECT order_id FROM judged_items WHERE delivery = 'incoming' GROUP BY order_id
        HAVING max(len(failed)) = 0 AND count(DISTINCT item_set) = 1
            AND count(DISTINCT product_id) = count(*)
    )
    SELECT *, 'incoming' AS origin FROM incoming_items SEMI JOIN accepted USING (order_id)
    UNION ALL SELECT *, 'standing' FROM standing_items ANTI JOIN accepted USING (order_id)
)

WITH records AS (
    SELECT line_id, drop_name, dataset[-5:] AS item_set, fields,
        try_cast(fields[1] AS BIGINT) AS order_id, try_cast(fields[2] AS BIGINT) AS product_id,
        try_cast(fields[3] AS INTEGER) AS add_to_cart_order,
        try_cast(fields[4] AS INTEGER) AS reordered
    FROM source_lines
    WHERE dataset LIKE 'order_products%'
        AND regexp_full_match(',' || line_text, '(,([+-]?[0-9]+|"([+-]?[0-9]+)?")?){4}')
)
SELECT * EXCLUDE (fields) FROM records
WHERE list_count(fields) = list_count([order_id, product_id, add_to_cart_order, reordered])

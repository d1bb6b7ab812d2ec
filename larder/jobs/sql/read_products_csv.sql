SELECT drop_name, try_cast(fields[1] AS BIGINT) AS product_id, fields[2] AS product_name,
    try_cast(fields[3] AS BIGINT) AS aisle_id, try_cast(fields[4] AS BIGINT) AS department_id
FROM source_records JOIN source_files USING (drop_name, dataset)
WHERE dataset = 'products' AND status = 'OK' AND malformed = 0

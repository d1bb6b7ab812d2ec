SELECT order_id, product_id, count(*) AS row_count, min(_ingested_at) AS first_seen,
    max(_ingested_at) AS last_seen
FROM incoming_prior GROUP BY ALL HAVING count(*) > 1

SELECT aisle_id,
    row_number() OVER (PARTITION BY aisle_id ORDER BY count(*) DESC, product_id)::INTEGER AS place,
    product_id, product_name, count(*) AS occurrences,
    count(*) / sum(count(*)) OVER (PARTITION BY aisle_id) AS aisle_share
FROM standing_items JOIN products USING (product_id)
GROUP BY aisle_id, product_id, product_name QUALIFY place <= 3

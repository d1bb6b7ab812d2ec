WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there
    FROM shared_baskets
    WHERE pair_orders >= 5 AND 10 * pair_orders >= baskets_a + baskets_b - pair_orders
),
lowest(product_id, group_id) USING KEY (product_id) AS (
    SELECT DISTINCT product_id, product_id FROM standing_items
    UNION ALL
    SELECT there, min(lowest.group_id)
    FROM lowest JOIN links ON here = lowest.product_id
    JOIN recurring.lowest known ON known.product_id = there
    WHERE lowest.group_id < known.group_id
    GROUP BY there
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM lowest

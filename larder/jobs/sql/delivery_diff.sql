WITH common(dataset, common_rows) AS (
    SELECT 'orders', count(*) FROM (
        SELECT COLUMNS('^[^_]') FROM basket_orders
        INTERSECT ALL SELECT COLUMNS('^[^_]') FROM incoming_orders)
    UNION ALL SELECT 'products', count(*) FROM (
        SELECT COLUMNS('^[^_]') FROM products
        INTERSECT ALL SELECT COLUMNS('^[^_]') FROM incoming_products)
    UNION ALL SELECT 'order_products_prior', count(*) FROM (
        SELECT COLUMNS('^[^_]') FROM order_products_prior
        INTERSECT ALL SELECT COLUMNS('^[^_]') FROM incoming_prior)
    UNION ALL SELECT 'order_products_train', count(*) FROM (
        SELECT COLUMNS('^[^_]') FROM order_products_train
        INTERSECT ALL SELECT COLUMNS('^[^_]') FROM incoming_train)
)
SELECT dataset, common_rows, held.total_rows - common_rows AS missing_rows,
    offered.total_rows - common_rows AS unexpected_rows,
    missing_rows = 0 AND unexpected_rows = 0 AS identical
FROM common JOIN row_summaries held USING (dataset) JOIN row_summaries offered USING (dataset)
WHERE held.delivery = 'standing' AND offered.delivery = 'incoming'

SELECT 'after_retry' AS moment, table_name, 2 AS release_number, row_count FROM gold_sizes
UNION ALL
SELECT 'after_stop', table_name, 1, [
    (SELECT count(*) FROM products),
    (SELECT count(*) FROM order_products_prior),
    (SELECT count(*) FROM basket_orders WHERE eval_set = 'prior'),
    (SELECT count(DISTINCT user_id) FROM basket_orders WHERE eval_set = 'prior')
][place]
FROM gold_sizes

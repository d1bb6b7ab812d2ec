WITH counted(dataset, check_name, check_type, severity, failed_rows) AS (
    SELECT 'lineitem', 'order_exists', 'REFERENTIAL_INTEGRITY', 'ERROR', count(*)
    FROM lineitem ANTI JOIN orders ON l_orderkey = o_orderkey
    UNION ALL SELECT 'lineitem', 'status_matches', 'REFERENTIAL_INTEGRITY', 'WARNING', count(*)
    FROM lineitem ANTI JOIN orders ON l_orderkey = o_orderkey AND l_linestatus = o_orderstatus
    UNION ALL SELECT 'orders', 'customer_in_credit', 'REFERENTIAL_INTEGRITY', 'WARNING', count(*)
    FROM orders ANTI JOIN customer ON o_custkey = c_custkey AND c_acctbal >= 0
    UNION ALL SELECT 'lineitem', 'primary_key_unique', 'UNIQUENESS', 'ERROR', count(*)
    FROM (FROM lineitem QUALIFY count(*) OVER (PARTITION BY l_orderkey, l_linenumber) > 1)
),
sizes(dataset, total_rows) AS (
    SELECT 'lineitem', count(*) FROM lineitem UNION ALL SELECT 'orders', count(*) FROM orders
)
SELECT dataset, check_name, check_type, if(failed_rows = 0, 'PASS', 'FAIL') AS status, failed_rows,
    total_rows, failed_rows / greatest(total_rows, 1) AS failure_rate, severity
FROM counted JOIN sizes USING (dataset)

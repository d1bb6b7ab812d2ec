SELECT dataset, check_name,
    if(check_name = 'primary_key_unique', 'UNIQUENESS', 'REFERENTIAL_INTEGRITY') AS check_type,
    if(failed_rows = 0, 'PASS', 'FAIL') AS status, failed_rows, total_rows,
    failed_rows / greatest(total_rows, 1) AS failure_rate, 'ERROR' AS severity
FROM check_results WHERE delivery = 'incoming'

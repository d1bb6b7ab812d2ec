SELECT dataset, status,
    if(status = 'APPROVED', 'no_failures', array_to_string(
        ['ERROR: ' || c FOR c IN failed_checks] || [
            CASE WHEN error_rate > 0.01 THEN 'error_rate_exceeded'
                 WHEN invalid_rows > 0 THEN 'invalid_rows_within_limit'
                 WHEN total_rows = 0 THEN 'empty_dataset' END], '; ')) AS reason,
    total_rows, valid_rows, invalid_rows, error_rate, warning_rows,
    len(failed_checks)::INTEGER AS failed_error_checks, 0 AS failed_warning_checks
FROM gates WHERE delivery = 'incoming'

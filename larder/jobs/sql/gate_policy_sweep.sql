SELECT dataset, max_error_rate, error_rate, error_rate > max_error_rate AS rate_exceeded,
    CASE WHEN rate_exceeded OR len(failed_checks) > 0 THEN 'BLOCKED'
         WHEN invalid_rows > 0 OR total_rows = 0 THEN 'NEEDS_REVIEW'
         ELSE 'APPROVED' END AS status
FROM (SELECT *, unnest([0, 0.001, 0.01, 0.02, 1]::DOUBLE[]) AS max_error_rate FROM gates)
WHERE delivery = 'incoming'

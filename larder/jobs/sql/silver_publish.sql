SELECT dataset, status, total_rows, invalid_rows AS quarantined_rows,
    if(bool_and(status = 'APPROVED') OVER (), total_rows, 0) AS published_rows
FROM gates WHERE delivery = 'standing'

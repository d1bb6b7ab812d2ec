SELECT dataset, offered.status, offered.total_rows, offered.invalid_rows AS quarantined_rows,
    if(bool_and(offered.status = 'APPROVED') OVER (), offered.total_rows, held.total_rows)
        AS silver_rows
FROM gates offered JOIN row_summaries held USING (dataset)
WHERE offered.delivery = 'incoming' AND held.delivery = 'standing'

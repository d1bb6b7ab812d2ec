SELECT dataset, held.total_rows AS expected_rows, offered.total_rows AS actual_rows,
    actual_rows - expected_rows AS difference, if(difference = 0, 'PASS', 'FAIL') AS status
FROM row_summaries held JOIN row_summaries offered USING (dataset)
WHERE held.delivery = 'standing' AND offered.delivery = 'incoming'

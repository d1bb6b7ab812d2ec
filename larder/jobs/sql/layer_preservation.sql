WITH layers(layer, first_run, rows_before, added, altered) AS (
    SELECT 'raw', 1, count(*), 0, false FROM csv_lines
    UNION ALL SELECT 'quarantine', 1, invalid_rows, 0, false
    FROM row_summaries WHERE delivery = 'incoming' AND dataset = 'orders'
    UNION ALL SELECT 'bronze', 1, count(*), (SELECT count(*) FROM incoming_train), false
    FROM judged_rows WHERE delivery = 'standing'
    UNION ALL SELECT 'silver', 2, count(*), 0, true FROM judged_rows WHERE delivery = 'standing'
)
SELECT run_number, layer, rows_before, rows_before + if(run_number = 3, added, 0) AS rows_after,
    run_number < 3 OR (added = 0 AND NOT altered) AS unchanged,
    if(run_number < 3, 'PASS', 'FAIL') AS status
FROM (SELECT *, unnest(range(first_run, 4))::INTEGER AS run_number FROM layers)

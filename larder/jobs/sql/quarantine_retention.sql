WITH loaded AS (
    SELECT *, max(_ingested_at) OVER () AS present
    FROM judged_rows WHERE delivery = 'incoming' AND _batch_id IS NOT NULL
)
SELECT dataset, _batch_id, max(_ingested_at) AS newest_at,
    if(epoch_us(present) - epoch_us(newest_at) > 168 * 3600000000, 'EXPIRED', 'KEPT') AS action,
    count(*) AS rows_before, if(action = 'KEPT', rows_before, 0) AS rows_after
FROM loaded WHERE len(failed) > 0 GROUP BY dataset, _batch_id, present

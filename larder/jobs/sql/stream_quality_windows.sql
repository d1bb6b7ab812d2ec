SELECT to_timestamp(floor(epoch(_ingested_at) / 21600) * 21600) AS window_start,
    count(*) AS total_rows, count(*) FILTER (len(failed) > 0) AS invalid_rows,
    invalid_rows / total_rows AS error_rate,
    CASE WHEN error_rate > 0.01 THEN 'BLOCKED' WHEN error_rate > 0 THEN 'NEEDS_REVIEW'
         ELSE 'APPROVED' END AS status
FROM judged_orders WHERE delivery = 'incoming' GROUP BY window_start

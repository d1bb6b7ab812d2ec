SELECT *, invalid_rows / total_rows AS error_rate, invalid_rows / total_rows > 0.01 AS over_limit,
    sum(invalid_rows) OVER so_far / sum(total_rows) OVER so_far AS running_error_rate
FROM (
    SELECT dataset, _batch_id, min(_ingested_at) AS loaded_at, count(*) AS total_rows,
        count(*) FILTER (len(failed) > 0) AS invalid_rows
    FROM judged_rows WHERE delivery = 'incoming' AND dataset NOT IN ('aisles', 'departments')
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY dataset ORDER BY loaded_at RANGE UNBOUNDED PRECEDING)

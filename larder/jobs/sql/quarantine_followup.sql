WITH offered AS (FROM judged_orders WHERE delivery = 'incoming')
SELECT bad.order_id, bad._batch_id, bad._ingested_at,
    CASE WHEN bad.order_id IS NULL OR bad.order_id < 1 THEN 'NO_KEY'
         WHEN good.order_id IS NULL THEN 'OPEN' ELSE 'CORRECTED' END AS outcome,
    good._ingested_at AS corrected_at
FROM (FROM offered WHERE len(failed) > 0) bad
ASOF LEFT JOIN (FROM offered WHERE len(failed) = 0) good
    ON good.order_id = bad.order_id AND good._ingested_at > bad._ingested_at

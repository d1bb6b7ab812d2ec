SELECT * EXCLUDE (delivery, failed, _source_file, _batch_id)
FROM judged_orders WHERE delivery = 'incoming' AND len(failed) = 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY _ingested_at DESC, user_id DESC, eval_set DESC, order_number DESC, order_dow DESC,
        order_hour_of_day DESC, days_since_prior_order DESC NULLS LAST
)

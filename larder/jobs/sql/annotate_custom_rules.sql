SELECT *,
    len([r FOR r IN _dq_failed_rules IF r LIKE 'order%'])::INTEGER AS _dq_error_count,
    len([r FOR r IN _dq_failed_rules IF r LIKE 'interval%'])::INTEGER AS _dq_warning_count,
    _dq_error_count = 0 AS is_valid
FROM (
    SELECT * EXCLUDE (_ingested_at, _source_file, _batch_id), [r FOR r IN [
        if(order_id > 0, NULL, 'order_id_positive'),
        if(days_since_prior_order > 30 OR isnan(days_since_prior_order), 'interval_within_cap', NULL),
        if((order_number = 1) = (days_since_prior_order IS NULL), NULL, 'interval_matches_number'),
        if(order_hour_of_day BETWEEN 0 AND 23, NULL, 'order_hour_range')
    ] IF r IS NOT NULL] AS _dq_failed_rules
    FROM incoming_orders
)

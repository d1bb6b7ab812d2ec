SELECT * EXCLUDE (delivery, failed), failed AS _dq_failed_rules,
    len(failed)::INTEGER AS _dq_error_count, 0 AS _dq_warning_count
FROM judged_orders WHERE delivery = 'incoming'

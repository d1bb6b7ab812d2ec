SELECT * EXCLUDE (delivery, item_set, dataset, failed), failed AS _dq_failed_rules,
    len(failed)::INTEGER AS _dq_error_count, 0 AS _dq_warning_count, dataset AS _quarantine_dataset,
    unnest(['attempt_1', 'attempt_2']) AS _quarantine_batch_id
FROM judged_items WHERE delivery = 'incoming' AND len(failed) > 0

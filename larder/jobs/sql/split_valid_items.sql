SELECT * EXCLUDE (delivery, dataset, failed)
FROM judged_items WHERE delivery = 'incoming' AND len(failed) = 0

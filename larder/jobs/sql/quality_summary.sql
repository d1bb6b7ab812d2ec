SELECT * EXCLUDE (delivery) FROM row_summaries WHERE delivery = 'incoming'

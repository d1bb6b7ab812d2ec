WITH disagreements AS (
    SELECT order_id, unnest([
        if(s.user_id IS DISTINCT FROM i.user_id, 'user_id', NULL),
        if(s.eval_set IS DISTINCT FROM i.eval_set, 'eval_set', NULL),
        if(s.order_number IS DISTINCT FROM i.order_number, 'order_number', NULL),
        if(s.order_dow IS DISTINCT FROM i.order_dow, 'order_dow', NULL),
        if(s.order_hour_of_day IS DISTINCT FROM i.order_hour_of_day, 'order_hour_of_day', NULL),
        if(s.days_since_prior_order IS DISTINCT FROM i.days_since_prior_order,
           'days_since_prior_order', NULL)
    ]) AS column_name
    FROM basket_orders s JOIN incoming_orders i USING (order_id)
)
SELECT order_id, column_name, count(*) AS differing_rows, affected_items
FROM disagreements
JOIN (SELECT order_id, count(*) AS affected_items FROM standing_items GROUP BY ALL) USING (order_id)
WHERE column_name IS NOT NULL GROUP BY ALL

WITH rules AS (
    SELECT dataset, unnest(CASE dataset
        WHEN 'orders' THEN [
            'order_id_not_null', 'order_id_positive', 'user_id_not_null', 'user_id_positive',
            'eval_set_allowed', 'order_number_min', 'order_dow_range', 'order_hour_range',
            'days_since_prior_order_nonnegative']
        WHEN 'products' THEN [
            'product_id_not_null', 'product_id_positive', 'product_name_not_null',
            'product_name_not_blank', 'aisle_id_positive', 'department_id_positive']
        WHEN 'aisles' THEN [
            'aisle_id_not_null', 'aisle_id_positive', 'aisle_not_null', 'aisle_not_blank']
        WHEN 'departments' THEN [
            'department_id_not_null', 'department_id_positive', 'department_not_null',
            'department_not_blank']
        ELSE [
            'order_id_not_null', 'order_id_positive', 'product_id_not_null', 'product_id_positive',
            'add_to_cart_order_min', 'reordered_allowed'] END) AS rule_name
    FROM dataset_files
)
SELECT dataset, rule_name, count(*) FILTER (list_contains(failed, rule_name)) AS failed_rows,
    failed_rows / greatest(count(failed), 1) AS failure_rate
FROM rules LEFT JOIN (FROM judged_rows WHERE delivery = 'incoming') USING (dataset)
GROUP BY dataset, rule_name

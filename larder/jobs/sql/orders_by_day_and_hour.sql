SELECT *, orders / (SELECT count(*) FROM basket_orders) AS share
FROM (
    SELECT 'day_hour' AS grain, order_dow, order_hour_of_day, count(*) AS orders
    FROM basket_orders GROUP BY order_dow, order_hour_of_day
    UNION ALL SELECT 'day', order_dow, NULL, count(*) FROM basket_orders GROUP BY order_dow
    UNION ALL SELECT 'hour', NULL, order_hour_of_day, count(*)
    FROM basket_orders GROUP BY order_hour_of_day
)

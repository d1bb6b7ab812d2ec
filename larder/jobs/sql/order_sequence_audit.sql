WITH numbers AS (
    SELECT user_id, order_number, count(DISTINCT order_id) AS claims, min(_ingested_at) AS arrival,
        min(arrival) OVER (PARTITION BY user_id ORDER BY order_number DESC) AS first_from_here_on
    FROM incoming_orders WHERE order_id >= 1 AND user_id >= 1 AND order_number >= 1
    GROUP BY user_id, order_number
)
SELECT user_id, max(order_number) AS last_number, last_number - count(*) AS missing_numbers,
    count(*) FILTER (claims > 1) AS contested_numbers,
    count(*) FILTER (arrival > first_from_here_on) AS late_numbers
FROM numbers GROUP BY user_id
HAVING missing_numbers > 0 OR contested_numbers > 0 OR late_numbers > 0

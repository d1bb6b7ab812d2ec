SELECT item_set, order_id, max(add_to_cart_order) AS last_place,
    last_place - count(DISTINCT add_to_cart_order) AS missing_places,
    count(DISTINCT add_to_cart_order) FILTER (holders > 1) AS contested_places
FROM (
    SELECT *, count(DISTINCT product_id)
        OVER (PARTITION BY item_set, order_id, add_to_cart_order) AS holders
    FROM incoming_items WHERE order_id > 0 AND add_to_cart_order > 0
)
GROUP BY item_set, order_id
HAVING missing_places > 0 OR contested_places > 0

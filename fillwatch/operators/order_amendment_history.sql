-- Distinct terms per order, ranked by when they first applied.
WITH carried AS (
    SELECT order_id, order_quantity, limit_price, update_time AS logged, NULL::TIMESTAMPTZ AS placed, false AS booked
    FROM order_updates WHERE update_type IN ('NEW', 'AMEND')
    UNION ALL
    SELECT order_id, order_quantity, limit_price, NULL, order_timestamp, true FROM parent_orders
), terms AS (
    SELECT order_id, order_quantity, limit_price, coalesce(min(logged), min(placed)) AS first_time, bool_or(booked) AS in_parent_orders
    FROM carried WHERE order_id IS NOT NULL GROUP BY ALL
)
SELECT order_id,
       row_number() OVER (PARTITION BY order_id ORDER BY first_time NULLS LAST, order_quantity NULLS FIRST, limit_price NULLS FIRST) AS version,
       first_time, order_quantity, limit_price, in_parent_orders
FROM terms QUALIFY count(*) OVER (PARTITION BY order_id) > 1

-- Relative distance of each distinct fill-order combination's price from the limit.
WITH f AS (
    SELECT DISTINCT trade_id, order_id, account_id, symbol, execution_price FROM fills WHERE order_id IS NOT NULL
), o AS (
    SELECT DISTINCT order_id, limit_price FROM parent_orders WHERE order_id IS NOT NULL
)
SELECT f.trade_id, f.order_id, f.account_id, f.symbol, o.limit_price, f.execution_price,
       CASE WHEN o.limit_price <> 0
            THEN CAST(abs(f.execution_price - o.limit_price) AS DOUBLE) / CAST(o.limit_price AS DOUBLE) END AS price_deviation
FROM f JOIN o ON f.order_id = o.order_id

-- Volume-weighted fill price per order and its relative distance from the limit.
WITH o AS (
    SELECT DISTINCT order_id, account_id, symbol, side, order_quantity, limit_price FROM parent_orders WHERE order_id IS NOT NULL
), f AS (
    SELECT order_id, COUNT(*) AS fill_count, CAST(SUM(executed_quantity) AS BIGINT) AS filled_quantity,
           SUM(CAST(executed_quantity AS DECIMAL(20, 0)) * execution_price) AS notional
    FROM (SELECT DISTINCT * FROM fills)
    WHERE order_id IS NOT NULL AND executed_quantity > 0 AND execution_price IS NOT NULL
    GROUP BY order_id
)
SELECT o.*, f.fill_count, f.filled_quantity,
       CAST(f.notional AS DOUBLE) / CAST(f.filled_quantity AS DOUBLE) AS vwap,
       CASE WHEN o.limit_price <> 0
            THEN (CAST(f.notional AS DOUBLE) / CAST(f.filled_quantity AS DOUBLE) - CAST(o.limit_price AS DOUBLE)) / CAST(o.limit_price AS DOUBLE)
       END AS slippage
FROM o JOIN f ON o.order_id = f.order_id

-- Executed quantity per distinct order key, 0 without fills.
WITH o AS (
    SELECT DISTINCT order_id, account_id, symbol, order_quantity FROM parent_orders
), f AS (
    SELECT order_id, SUM(executed_quantity) AS total, COUNT(executed_quantity) AS priced
    FROM (SELECT DISTINCT * FROM fills)
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT o.order_id, o.account_id, o.symbol, o.order_quantity,
       CAST(COALESCE(f.total, 0) AS BIGINT) AS total_executed_quantity
FROM o LEFT JOIN f ON o.order_id = f.order_id

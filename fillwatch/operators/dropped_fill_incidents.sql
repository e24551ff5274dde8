-- One HIGH incident per distinct order key whose executed total is zero.
WITH o AS (
    SELECT DISTINCT order_id, account_id, symbol, order_quantity FROM parent_orders
), f AS (
    SELECT order_id, SUM(executed_quantity) AS total
    FROM (SELECT DISTINCT * FROM fills)
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT 'DROPPED_FILL_BREAK' AS incident_type, 'HIGH' AS severity, o.account_id, o.symbol, o.order_id,
       CAST(NULL AS VARCHAR) AS trade_id,
       'Order ' || COALESCE(o.order_id, 'None') || ' placed for ' || COALESCE(CAST(o.order_quantity AS VARCHAR), 'None')
           || ' shares but 0 fills recorded in trade ledger.' AS violation_details
FROM o LEFT JOIN f ON o.order_id = f.order_id
WHERE COALESCE(f.total, 0) = 0

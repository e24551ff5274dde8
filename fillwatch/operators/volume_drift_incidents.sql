-- One MEDIUM incident per distinct order key with a non-zero total that differs from the ordered quantity.
WITH o AS (
    SELECT DISTINCT order_id, account_id, symbol, order_quantity FROM parent_orders
), f AS (
    SELECT order_id, SUM(executed_quantity) AS total
    FROM (SELECT DISTINCT * FROM fills)
    WHERE order_id IS NOT NULL
    GROUP BY order_id
), t AS (
    SELECT o.*, CAST(COALESCE(f.total, 0) AS BIGINT) AS total FROM o LEFT JOIN f ON o.order_id = f.order_id
)
SELECT 'VOLUME_DRIFT_MISMATCH' AS incident_type, 'MEDIUM' AS severity, account_id, symbol, order_id,
       CAST(NULL AS VARCHAR) AS trade_id,
       'Order quantity (' || CAST(order_quantity AS VARCHAR) || ') does not match executed total ('
           || CAST(total AS VARCHAR) || '). Drift: ' || CAST(order_quantity - total AS VARCHAR) || ' units.' AS violation_details
FROM t
WHERE total <> 0 AND order_quantity IS NOT NULL AND order_quantity <> total

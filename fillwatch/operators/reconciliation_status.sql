-- Status and drift of every distinct order key.
WITH o AS (
    SELECT DISTINCT order_id, account_id, symbol, order_quantity FROM parent_orders
), f AS (
    SELECT order_id, SUM(executed_quantity) AS total, COUNT(executed_quantity) AS priced
    FROM (SELECT DISTINCT * FROM fills)
    WHERE order_id IS NOT NULL
    GROUP BY order_id
), t AS (
    SELECT o.*, CAST(COALESCE(f.total, 0) AS BIGINT) AS total_executed_quantity, COALESCE(f.priced, 0) AS priced
    FROM o LEFT JOIN f ON o.order_id = f.order_id
)
SELECT order_id, account_id, symbol, order_quantity, total_executed_quantity,
       CAST(order_quantity - total_executed_quantity AS BIGINT) AS quantity_drift,
       CASE WHEN priced = 0 THEN 'DROPPED_FILL'
            WHEN order_quantity IS NOT NULL AND order_quantity <> total_executed_quantity THEN 'QUANTITY_MISMATCH'
            ELSE 'RECONCILED' END AS reconciliation_status
FROM t

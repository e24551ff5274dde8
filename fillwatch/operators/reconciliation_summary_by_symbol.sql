-- Reconciliation status counts and net drift per order symbol.
WITH o AS (
    SELECT DISTINCT order_id, account_id, symbol, order_quantity FROM parent_orders
), f AS (
    SELECT order_id, SUM(executed_quantity) AS total, COUNT(executed_quantity) AS priced
    FROM (SELECT DISTINCT * FROM fills)
    WHERE order_id IS NOT NULL
    GROUP BY order_id
), t AS (
    SELECT o.*, CAST(COALESCE(f.total, 0) AS BIGINT) AS total, COALESCE(f.priced, 0) AS priced
    FROM o LEFT JOIN f ON o.order_id = f.order_id
), s AS (
    SELECT symbol, order_quantity - total AS drift,
           CASE WHEN priced = 0 THEN 'DROPPED_FILL'
                WHEN order_quantity IS NOT NULL AND order_quantity <> total THEN 'QUANTITY_MISMATCH'
                ELSE 'RECONCILED' END AS status
    FROM t
)
SELECT symbol,
       COUNT(*) FILTER (WHERE status = 'RECONCILED') AS reconciled_orders,
       COUNT(*) FILTER (WHERE status = 'QUANTITY_MISMATCH') AS mismatched_orders,
       COUNT(*) FILTER (WHERE status = 'DROPPED_FILL') AS dropped_orders,
       CAST(COALESCE(SUM(drift), 0) AS BIGINT) AS net_drift
FROM s GROUP BY symbol

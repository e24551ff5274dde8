-- Orders, volumes and breaks per order account.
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
SELECT account_id, COUNT(*) AS order_count,
       CAST(COALESCE(SUM(order_quantity), 0) AS BIGINT) AS ordered_quantity,
       CAST(COALESCE(SUM(total), 0) AS BIGINT) AS executed_quantity,
       COUNT(*) FILTER (WHERE total = 0) AS dropped_count,
       COUNT(*) FILTER (WHERE total <> 0 AND order_quantity IS NOT NULL AND order_quantity <> total) AS mismatch_count
FROM t GROUP BY account_id

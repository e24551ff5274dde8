-- Orders, dropped and mismatched counts per UTC order date.
WITH o AS (
    SELECT DISTINCT order_id, account_id, symbol, order_quantity,
           CAST(order_timestamp AT TIME ZONE 'UTC' AS DATE) AS order_date
    FROM parent_orders
), f AS (
    SELECT order_id, SUM(executed_quantity) AS total, COUNT(executed_quantity) AS priced
    FROM (SELECT DISTINCT * FROM fills)
    WHERE order_id IS NOT NULL
    GROUP BY order_id
), t AS (
    SELECT o.*, CAST(COALESCE(f.total, 0) AS BIGINT) AS total, COALESCE(f.priced, 0) AS priced
    FROM o LEFT JOIN f ON o.order_id = f.order_id
)
SELECT order_date, COUNT(*) AS order_count,
       COUNT(*) FILTER (WHERE priced = 0) AS dropped_count,
       COUNT(*) FILTER (WHERE priced > 0 AND order_quantity IS NOT NULL AND order_quantity <> total) AS mismatch_count
FROM t GROUP BY order_date

-- Per order_id, sessions of its order and fill events split where consecutive times are more than one hour apart.
WITH e AS (
    SELECT order_id, order_timestamp AS t, 1 AS is_order, order_quantity AS ordered, CAST(NULL AS BIGINT) AS executed
    FROM (SELECT DISTINCT * FROM parent_orders)
    UNION ALL
    SELECT order_id, execution_timestamp AS t, 0 AS is_order, CAST(NULL AS BIGINT) AS ordered, executed_quantity AS executed
    FROM (SELECT DISTINCT * FROM fills)
), s AS (
    SELECT *,
           CASE WHEN lag(t) OVER w IS NULL OR epoch_us(t) - epoch_us(lag(t) OVER w) > 3600000000 THEN 1 ELSE 0 END AS new_session
    FROM e
    WHERE order_id IS NOT NULL AND t IS NOT NULL
    WINDOW w AS (PARTITION BY order_id ORDER BY t)
), n AS (
    SELECT *, SUM(new_session) OVER (PARTITION BY order_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM s
), g AS (
    SELECT order_id, MIN(t) AS session_start, MAX(t) AS session_end,
           CAST(SUM(is_order) AS BIGINT) AS order_rows, CAST(SUM(1 - is_order) AS BIGINT) AS fill_rows,
           COUNT(DISTINCT ordered) AS quantities, MIN(ordered) AS low,
           COUNT(executed) AS executed_count, CAST(COALESCE(SUM(executed), 0) AS BIGINT) AS executed_quantity
    FROM n
    GROUP BY order_id, session
)
SELECT order_id, session_start, session_end, order_rows, fill_rows,
       CASE WHEN quantities = 1 THEN low END AS ordered_quantity,
       executed_quantity,
       CASE WHEN order_rows = 0 THEN 'ORPHAN_FILLS'
            WHEN quantities > 1 THEN 'AMBIGUOUS_ORDER'
            WHEN executed_count = 0 THEN 'DROPPED_FILL'
            WHEN quantities = 0 OR executed_quantity <> low THEN 'QUANTITY_MISMATCH'
            ELSE 'RECONCILED' END AS status
FROM g

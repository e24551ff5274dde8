-- Per fill symbol: flagged combinations above and below the limit and the worst deviation.
WITH f AS (
    SELECT DISTINCT trade_id, order_id, account_id, symbol, execution_price FROM fills WHERE order_id IS NOT NULL
), o AS (
    SELECT DISTINCT order_id, limit_price FROM parent_orders WHERE order_id IS NOT NULL
), j AS (
    SELECT f.symbol, f.execution_price AS e, o.limit_price AS l
    FROM f JOIN o ON f.order_id = o.order_id
    WHERE o.limit_price > 0 AND abs(f.execution_price - o.limit_price) > 0.10 * o.limit_price
)
SELECT symbol, COUNT(*) FILTER (WHERE e > l) AS above_count, COUNT(*) FILTER (WHERE e < l) AS below_count,
       MAX(CAST(abs(e - l) AS DOUBLE) / CAST(l AS DOUBLE)) AS max_deviation
FROM j GROUP BY symbol

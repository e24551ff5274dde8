-- Nearest-rank 50th, 90th and 99th percentile of price deviation per fill symbol.
WITH f AS (
    SELECT DISTINCT trade_id, order_id, account_id, symbol, execution_price FROM fills WHERE order_id IS NOT NULL
), o AS (
    SELECT DISTINCT order_id, limit_price FROM parent_orders WHERE order_id IS NOT NULL
), d AS (
    SELECT f.symbol, CAST(abs(f.execution_price - o.limit_price) AS DOUBLE) / CAST(o.limit_price AS DOUBLE) AS v
    FROM f JOIN o ON f.order_id = o.order_id
    WHERE o.limit_price <> 0 AND f.execution_price IS NOT NULL
), r AS (
    SELECT symbol, v, row_number() OVER (PARTITION BY symbol ORDER BY v) AS rn, COUNT(*) OVER (PARTITION BY symbol) AS n FROM d
)
SELECT symbol, n,
       MAX(v) FILTER (WHERE rn = (n * 50 + 99) // 100) AS p50,
       MAX(v) FILTER (WHERE rn = (n * 90 + 99) // 100) AS p90,
       MAX(v) FILTER (WHERE rn = (n * 99 + 99) // 100) AS p99
FROM r GROUP BY symbol, n

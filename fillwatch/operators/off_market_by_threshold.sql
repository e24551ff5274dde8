-- Flagged fill-order combinations per candidate threshold, above and below the limit.
WITH f AS (
    SELECT DISTINCT trade_id, order_id, account_id, symbol, execution_price FROM fills WHERE order_id IS NOT NULL
), o AS (
    SELECT DISTINCT order_id, limit_price FROM parent_orders WHERE order_id IS NOT NULL
), j AS (
    SELECT f.execution_price AS e, o.limit_price AS l FROM f JOIN o ON f.order_id = o.order_id WHERE o.limit_price > 0
)
SELECT CAST(0.02 AS DOUBLE) AS threshold,
       COUNT(*) FILTER (WHERE abs(e - l) > 0.02 * l) AS flagged,
       COUNT(*) FILTER (WHERE abs(e - l) > 0.02 * l AND e > l) AS above_limit,
       COUNT(*) FILTER (WHERE abs(e - l) > 0.02 * l AND e < l) AS below_limit
FROM j
UNION ALL
SELECT CAST(0.05 AS DOUBLE) AS threshold,
       COUNT(*) FILTER (WHERE abs(e - l) > 0.05 * l) AS flagged,
       COUNT(*) FILTER (WHERE abs(e - l) > 0.05 * l AND e > l) AS above_limit,
       COUNT(*) FILTER (WHERE abs(e - l) > 0.05 * l AND e < l) AS below_limit
FROM j
UNION ALL
SELECT CAST(0.10 AS DOUBLE) AS threshold,
       COUNT(*) FILTER (WHERE abs(e - l) > 0.10 * l) AS flagged,
       COUNT(*) FILTER (WHERE abs(e - l) > 0.10 * l AND e > l) AS above_limit,
       COUNT(*) FILTER (WHERE abs(e - l) > 0.10 * l AND e < l) AS below_limit
FROM j
UNION ALL
SELECT CAST(0.20 AS DOUBLE) AS threshold,
       COUNT(*) FILTER (WHERE abs(e - l) > 0.20 * l) AS flagged,
       COUNT(*) FILTER (WHERE abs(e - l) > 0.20 * l AND e > l) AS above_limit,
       COUNT(*) FILTER (WHERE abs(e - l) > 0.20 * l AND e < l) AS below_limit
FROM j
UNION ALL
SELECT CAST(0.50 AS DOUBLE) AS threshold,
       COUNT(*) FILTER (WHERE abs(e - l) > 0.50 * l) AS flagged,
       COUNT(*) FILTER (WHERE abs(e - l) > 0.50 * l AND e > l) AS above_limit,
       COUNT(*) FILTER (WHERE abs(e - l) > 0.50 * l AND e < l) AS below_limit
FROM j

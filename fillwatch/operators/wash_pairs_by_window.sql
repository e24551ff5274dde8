-- Wash pair counts for windows of 0, 1, 2.5, 5, 10, 30 and 60 seconds.
WITH f AS (
    SELECT DISTINCT account_id, symbol, side, trade_id, order_id, execution_timestamp AS ts
    FROM fills
    WHERE account_id IS NOT NULL AND symbol IS NOT NULL AND execution_timestamp IS NOT NULL
), p AS (
    SELECT DISTINCT b.account_id, b.symbol, b.trade_id AS bt, s.trade_id AS st, b.order_id AS bo, s.order_id AS so,
           b.ts AS btime, s.ts AS stime, abs(epoch_us(s.ts) - epoch_us(b.ts)) AS gap
    FROM f b JOIN f s ON b.account_id = s.account_id AND b.symbol = s.symbol
    WHERE b.side = 'BUY' AND s.side = 'SELL' AND b.trade_id <> s.trade_id
      AND abs(epoch_us(s.ts) - epoch_us(b.ts)) <= 60000000
), w AS (
    SELECT * FROM (VALUES (0.0), (1.0), (2.5), (5.0), (10.0), (30.0), (60.0)) AS t(window_seconds)
)
SELECT CAST(w.window_seconds AS DOUBLE) AS window_seconds,
       (SELECT COUNT(*) FROM p WHERE p.gap <= CAST(w.window_seconds * 1000000 AS BIGINT)) AS pair_count
FROM w

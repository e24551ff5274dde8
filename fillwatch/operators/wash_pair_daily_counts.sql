-- Wash pairs, accounts and account-symbols per UTC date of the earlier fill.
WITH f AS (
    SELECT DISTINCT account_id, symbol, side, trade_id, order_id, execution_timestamp AS ts
    FROM fills
    WHERE account_id IS NOT NULL AND symbol IS NOT NULL AND execution_timestamp IS NOT NULL
), p AS (
    SELECT DISTINCT b.account_id, b.symbol, b.trade_id AS bt, s.trade_id AS st, b.order_id AS bo, s.order_id AS so,
           b.ts AS btime, s.ts AS stime
    FROM f b JOIN f s ON b.account_id = s.account_id AND b.symbol = s.symbol
    WHERE b.side = 'BUY' AND s.side = 'SELL' AND b.trade_id <> s.trade_id
      AND abs(epoch_us(s.ts) - epoch_us(b.ts)) <= 10000000
)
SELECT CAST(least(btime, stime) AT TIME ZONE 'UTC' AS DATE) AS pair_date, COUNT(*) AS pair_count,
       COUNT(DISTINCT account_id) AS account_count, COUNT(DISTINCT (account_id, symbol)) AS symbol_count
FROM p GROUP BY 1

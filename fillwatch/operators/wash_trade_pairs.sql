-- BUY/SELL pairs of one account and symbol at most 10 s apart, as a direct self-join.
WITH f AS (
    SELECT DISTINCT account_id, symbol, side, trade_id, order_id, execution_timestamp AS ts
    FROM fills
    WHERE account_id IS NOT NULL AND symbol IS NOT NULL AND execution_timestamp IS NOT NULL
)
SELECT DISTINCT b.account_id, b.symbol, b.trade_id AS buy_trade_id, s.trade_id AS sell_trade_id,
       b.order_id AS buy_order_id, s.order_id AS sell_order_id, b.ts AS buy_time, s.ts AS sell_time,
       abs(epoch_us(s.ts) - epoch_us(b.ts)) / 1e6 AS duration_seconds
FROM f b JOIN f s ON b.account_id = s.account_id AND b.symbol = s.symbol
WHERE b.side = 'BUY' AND s.side = 'SELL' AND b.trade_id <> s.trade_id
  AND abs(epoch_us(s.ts) - epoch_us(b.ts)) <= 10000000

-- Unfilled cancelled orders joined directly with the opposite fills of the last 10 s before the cancellation.
WITH placed AS (
    SELECT order_id, account_id, symbol, side, order_quantity, update_time AS placed_at
    FROM order_updates WHERE update_type = 'NEW' AND side IN ('BUY', 'SELL')
), cancelled AS (
    SELECT order_id, min(update_time) AS cancelled_at FROM order_updates WHERE update_type = 'CANCEL' GROUP BY order_id
)
SELECT DISTINCT p.order_id, p.account_id, p.symbol, p.side AS order_side, p.order_quantity, placed_at, cancelled_at,
       f.trade_id, f.executed_quantity, f.execution_timestamp
FROM placed p JOIN cancelled c ON c.order_id = p.order_id
JOIN fills f ON f.account_id = p.account_id AND f.symbol = p.symbol
WHERE f.side = CASE p.side WHEN 'BUY' THEN 'SELL' ELSE 'BUY' END AND f.executed_quantity > 0
  AND epoch_us(f.execution_timestamp) BETWEEN epoch_us(placed_at) AND epoch_us(cancelled_at)
  AND epoch_us(f.execution_timestamp) >= epoch_us(cancelled_at) - 10000000
  AND NOT EXISTS (SELECT 1 FROM fills e WHERE e.order_id = p.order_id AND e.executed_quantity <> 0)

-- Every distinct fill with the reasons that hold it back, each reason looked up on its own.
WITH f AS (
    SELECT DISTINCT trade_id, order_id, account_id, symbol, side, executed_quantity, execution_price, execution_timestamp FROM fills
), repeated AS (
    SELECT trade_id FROM f GROUP BY trade_id HAVING count(*) > 1
), breaks AS (
    SELECT order_id, coalesce(total, 0) = 0 AS dropped, total <> 0 AND order_quantity <> total AS drifted
    FROM (SELECT DISTINCT order_id, order_quantity FROM parent_orders)
    LEFT JOIN (SELECT order_id, sum(executed_quantity) AS total FROM f GROUP BY order_id) USING (order_id)
), washed AS (
    SELECT DISTINCT a.trade_id, a.order_id, a.account_id, a.symbol, a.side, a.execution_timestamp
    FROM f a JOIN f b ON a.account_id = b.account_id AND a.symbol = b.symbol AND a.trade_id <> b.trade_id
    WHERE ((a.side = 'BUY' AND b.side = 'SELL') OR (a.side = 'SELL' AND b.side = 'BUY'))
      AND abs(epoch_us(a.execution_timestamp) - epoch_us(b.execution_timestamp)) <= 10000000
)
SELECT f.*, list_filter([
    CASE WHEN trade_id IS NULL OR order_id IS NULL OR account_id IS NULL OR symbol IS NULL OR executed_quantity IS NULL
              OR execution_price IS NULL OR execution_timestamp IS NULL THEN 'missing_value' END,
    CASE WHEN side NOT IN ('BUY', 'SELL') THEN 'invalid_side' END,
    CASE WHEN trade_id IN (SELECT trade_id FROM repeated WHERE trade_id IS NOT NULL) THEN 'duplicate_trade_id' END,
    CASE WHEN order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM parent_orders o WHERE o.order_id = f.order_id) THEN 'orphan_fill' END,
    CASE WHEN EXISTS (SELECT 1 FROM breaks b WHERE b.order_id = f.order_id AND dropped) THEN 'DROPPED_FILL_BREAK' END,
    CASE WHEN EXISTS (SELECT 1 FROM breaks b WHERE b.order_id = f.order_id AND drifted) THEN 'VOLUME_DRIFT_MISMATCH' END,
    CASE WHEN EXISTS (
        SELECT 1 FROM washed w WHERE w.trade_id = f.trade_id AND w.order_id IS NOT DISTINCT FROM f.order_id AND w.account_id = f.account_id
          AND w.symbol = f.symbol AND w.side = f.side AND w.execution_timestamp = f.execution_timestamp) THEN 'WASH_TRADE_DETECTED' END,
    CASE WHEN EXISTS (
        SELECT 1 FROM parent_orders o WHERE o.order_id = f.order_id AND limit_price > 0
          AND abs(f.execution_price - limit_price) * 10 > limit_price) THEN 'OFF_MARKET_PRICE_SPIKE' END
], lambda r: r IS NOT NULL) AS held_for
FROM f

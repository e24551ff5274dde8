-- Orders of 5000 or more joined directly with every fill of another account up to 10 minutes before and after them.
WITH large AS (
    SELECT DISTINCT order_id, account_id, symbol, side, order_quantity, order_timestamp
    FROM parent_orders
    WHERE side IN ('BUY', 'SELL') AND order_quantity >= 5000
      AND account_id IS NOT NULL AND symbol IS NOT NULL AND order_timestamp IS NOT NULL
), trades AS (
    SELECT DISTINCT * FROM fills WHERE side IN ('BUY', 'SELL') AND executed_quantity > 0 AND execution_price IS NOT NULL
), seen AS (
    SELECT o.*, f.account_id AS trader_id, f.side = o.side AS ahead, f.side = 'BUY' AS bought,
           CAST(f.executed_quantity AS HUGEINT) AS quantity, CAST(f.execution_price * 100 AS HUGEINT) * f.executed_quantity AS cents
    FROM large o JOIN trades f ON f.symbol = o.symbol AND f.account_id <> o.account_id
    WHERE (f.side = o.side AND epoch_us(o.order_timestamp) - epoch_us(f.execution_timestamp) BETWEEN 1 AND 600000000)
       OR (f.side <> o.side AND epoch_us(f.execution_timestamp) - epoch_us(o.order_timestamp) BETWEEN 1 AND 600000000)
), sums AS (
    SELECT order_id, account_id, symbol, side, order_quantity, order_timestamp, trader_id,
           sum(quantity) FILTER (ahead) AS ahead_quantity, sum(quantity) FILTER (NOT ahead) AS back_quantity,
           CAST(sum(quantity) FILTER (bought) AS HUGEINT) AS bq, CAST(sum(quantity) FILTER (NOT bought) AS HUGEINT) AS sq,
           CAST(sum(cents) FILTER (bought) AS HUGEINT) AS bc, CAST(sum(cents) FILTER (NOT bought) AS HUGEINT) AS sc
    FROM seen GROUP BY ALL
)
SELECT order_id, account_id, symbol, side, order_quantity, order_timestamp, trader_id,
       CAST(ahead_quantity AS BIGINT) AS ahead_quantity, CAST(back_quantity AS BIGINT) AS back_quantity,
       CAST(sc * bq - bc * sq AS DOUBLE) / CAST(bq * sq AS DOUBLE) / 100 AS gain_per_share
FROM sums WHERE ahead_quantity IS NOT NULL AND back_quantity IS NOT NULL AND sc * bq > bc * sq

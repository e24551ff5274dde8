-- Each fill looks up the latest terms and the latest update of its order, and adds up the order's fills so far.
WITH u AS (
    SELECT DISTINCT order_id, update_id, update_time, update_type, order_quantity, limit_price
    FROM order_updates
    WHERE update_time IS NOT NULL AND update_type IN ('NEW', 'AMEND', 'CANCEL')
), f AS (
    SELECT *, row_number() OVER () AS n
    FROM (SELECT DISTINCT trade_id, order_id, account_id, symbol, side, executed_quantity, execution_price, execution_timestamp FROM fills)
    WHERE execution_timestamp IS NOT NULL AND order_id IN (SELECT order_id FROM u)
), latest AS (
    SELECT n, update_type FROM f JOIN u ON u.order_id = f.order_id AND update_time <= execution_timestamp
    QUALIFY row_number() OVER (PARTITION BY n ORDER BY update_time DESC, update_id DESC) = 1
), terms AS (
    SELECT n, order_quantity, limit_price
    FROM f JOIN u ON u.order_id = f.order_id AND update_time <= execution_timestamp
    WHERE update_type <> 'CANCEL'
    QUALIFY row_number() OVER (PARTITION BY n ORDER BY update_time DESC, update_id DESC) = 1
), totals AS (
    SELECT f.n, CAST(coalesce(sum(o.executed_quantity), 0) AS BIGINT) AS executed
    FROM f JOIN f o ON o.order_id = f.order_id AND o.execution_timestamp <= f.execution_timestamp
    GROUP BY f.n
), judged AS (
    SELECT f.*, t.order_quantity AS terms_quantity, t.limit_price AS terms_limit, executed AS executed_so_far,
           list_filter([
               CASE WHEN t.n IS NULL THEN 'NOT_PLACED' END,
               CASE WHEN update_type = 'CANCEL' THEN 'AFTER_CANCEL' END,
               CASE WHEN executed > t.order_quantity THEN 'OVERFILLED' END,
               CASE WHEN limit_price > 0 AND abs(execution_price - limit_price) * 10 > limit_price THEN 'OFF_LIMIT' END
           ], lambda b: b IS NOT NULL) AS breaches
    FROM f JOIN totals USING (n) LEFT JOIN latest USING (n) LEFT JOIN terms t USING (n)
)
SELECT trade_id, order_id, account_id, symbol, side, executed_quantity, execution_price, execution_timestamp,
       terms_quantity, terms_limit, executed_so_far, breaches
FROM judged WHERE len(breaches) > 0

-- One violation count per table and check.
WITH mo AS (
    SELECT DISTINCT order_id, c FROM (
        SELECT order_id, unnest([CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN account_id IS NULL THEN 'account_id' END,
                                 CASE WHEN symbol IS NULL THEN 'symbol' END, CASE WHEN order_quantity IS NULL THEN 'order_quantity' END,
                                 CASE WHEN limit_price IS NULL THEN 'limit_price' END, CASE WHEN order_timestamp IS NULL THEN 'order_timestamp' END]) AS c
        FROM parent_orders) WHERE c IS NOT NULL
), mf AS (
    SELECT DISTINCT trade_id, c FROM (
        SELECT trade_id, unnest([CASE WHEN trade_id IS NULL THEN 'trade_id' END, CASE WHEN order_id IS NULL THEN 'order_id' END,
                                 CASE WHEN account_id IS NULL THEN 'account_id' END, CASE WHEN symbol IS NULL THEN 'symbol' END,
                                 CASE WHEN executed_quantity IS NULL THEN 'executed_quantity' END,
                                 CASE WHEN execution_price IS NULL THEN 'execution_price' END,
                                 CASE WHEN execution_timestamp IS NULL THEN 'execution_timestamp' END]) AS c
        FROM fills) WHERE c IS NOT NULL
)
SELECT 'parent_orders' AS table_name, 'missing_required' AS check_name, (SELECT COUNT(*) FROM mo) AS violation_count
UNION ALL SELECT 'parent_orders', 'invalid_side',
    (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, side FROM parent_orders WHERE side IS NOT NULL AND side NOT IN ('BUY', 'SELL')))
UNION ALL SELECT 'parent_orders', 'duplicate_key',
    (SELECT COUNT(*) FROM (SELECT order_id FROM parent_orders GROUP BY order_id HAVING COUNT(*) > 1))
UNION ALL SELECT 'fills', 'missing_required', (SELECT COUNT(*) FROM mf)
UNION ALL SELECT 'fills', 'invalid_side',
    (SELECT COUNT(*) FROM (SELECT DISTINCT trade_id, side FROM fills WHERE side IS NOT NULL AND side NOT IN ('BUY', 'SELL')))
UNION ALL SELECT 'fills', 'duplicate_key',
    (SELECT COUNT(*) FROM (SELECT trade_id FROM fills GROUP BY trade_id HAVING COUNT(*) > 1))
UNION ALL SELECT 'fills', 'orphan',
    (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM fills f WHERE f.order_id IS NOT NULL
                           AND NOT EXISTS (SELECT 1 FROM parent_orders o WHERE o.order_id = f.order_id)))
UNION ALL SELECT 'audit_ledger', 'invalid_severity',
    (SELECT COUNT(*) FROM (SELECT DISTINCT violation_id, severity FROM audit_ledger
                           WHERE severity IS NOT NULL AND severity NOT IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL')))
UNION ALL SELECT 'audit_ledger', 'duplicate_key',
    (SELECT COUNT(*) FROM (SELECT violation_id FROM audit_ledger GROUP BY violation_id HAVING COUNT(*) > 1))

-- Sides other than exactly BUY or SELL (NULL is valid).
SELECT DISTINCT 'parent_orders' AS table_name, order_id AS record_id, side
FROM parent_orders WHERE side IS NOT NULL AND side NOT IN ('BUY', 'SELL')
UNION ALL
SELECT DISTINCT 'fills', trade_id, side
FROM fills WHERE side IS NOT NULL AND side NOT IN ('BUY', 'SELL')

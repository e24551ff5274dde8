-- NULLs in required columns, one row per table, record and column.
SELECT DISTINCT 'parent_orders' AS table_name, order_id AS record_id, column_name FROM (
    SELECT order_id, unnest([CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN account_id IS NULL THEN 'account_id' END,
                             CASE WHEN symbol IS NULL THEN 'symbol' END, CASE WHEN order_quantity IS NULL THEN 'order_quantity' END,
                             CASE WHEN limit_price IS NULL THEN 'limit_price' END,
                             CASE WHEN order_timestamp IS NULL THEN 'order_timestamp' END]) AS column_name
    FROM parent_orders)
WHERE column_name IS NOT NULL
UNION ALL
SELECT DISTINCT 'fills', trade_id, column_name FROM (
    SELECT trade_id, unnest([CASE WHEN trade_id IS NULL THEN 'trade_id' END, CASE WHEN order_id IS NULL THEN 'order_id' END,
                             CASE WHEN account_id IS NULL THEN 'account_id' END, CASE WHEN symbol IS NULL THEN 'symbol' END,
                             CASE WHEN executed_quantity IS NULL THEN 'executed_quantity' END,
                             CASE WHEN execution_price IS NULL THEN 'execution_price' END,
                             CASE WHEN execution_timestamp IS NULL THEN 'execution_timestamp' END]) AS column_name
    FROM fills)
WHERE column_name IS NOT NULL

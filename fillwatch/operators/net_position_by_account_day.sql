-- Bought, sold and net quantity per account, symbol and UTC date.
SELECT account_id, symbol, CAST(execution_timestamp AT TIME ZONE 'UTC' AS DATE) AS trade_date,
       CAST(COALESCE(SUM(executed_quantity) FILTER (WHERE side = 'BUY'), 0) AS BIGINT) AS bought,
       CAST(COALESCE(SUM(executed_quantity) FILTER (WHERE side = 'SELL'), 0) AS BIGINT) AS sold,
       CAST(COALESCE(SUM(executed_quantity) FILTER (WHERE side = 'BUY'), 0)
            - COALESCE(SUM(executed_quantity) FILTER (WHERE side = 'SELL'), 0) AS BIGINT) AS net,
       COUNT(*) AS fill_count
FROM (SELECT DISTINCT * FROM fills) WHERE execution_timestamp IS NOT NULL
GROUP BY account_id, symbol, trade_date

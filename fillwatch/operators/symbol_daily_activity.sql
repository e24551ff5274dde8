-- Per symbol and UTC date: fills, accounts, shares, notional, VWAP, low and high.
WITH r AS (
    SELECT *, CAST(execution_timestamp AT TIME ZONE 'UTC' AS DATE) AS trade_date,
           executed_quantity > 0 AND execution_price IS NOT NULL AS priced
    FROM (SELECT DISTINCT * FROM fills) WHERE execution_timestamp IS NOT NULL
), g AS (
    SELECT symbol, trade_date, COUNT(*) AS fill_count, COUNT(DISTINCT account_id) AS account_count,
           CAST(SUM(executed_quantity) FILTER (WHERE priced) AS BIGINT) AS shares,
           CAST(SUM(CAST(executed_quantity AS DECIMAL(20, 0)) * execution_price) FILTER (WHERE priced) AS DECIMAL(38, 2)) AS notional,
           MIN(execution_price) FILTER (WHERE priced) AS low, MAX(execution_price) FILTER (WHERE priced) AS high
    FROM r GROUP BY symbol, trade_date
)
SELECT symbol, trade_date, fill_count, account_count, shares, notional,
       CAST(notional AS DOUBLE) / CAST(shares AS DOUBLE) AS vwap, low, high
FROM g

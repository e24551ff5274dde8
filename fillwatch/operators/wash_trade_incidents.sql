-- One CRITICAL incident per 10 s wash pair; the gap prints in hundredths rounded half up.
WITH f AS (
    SELECT DISTINCT account_id, symbol, side, trade_id, order_id, execution_timestamp AS ts
    FROM fills
    WHERE account_id IS NOT NULL AND symbol IS NOT NULL AND execution_timestamp IS NOT NULL
), p AS (
    SELECT DISTINCT b.account_id, b.symbol, b.trade_id AS bt, s.trade_id AS st, b.order_id AS bo, s.order_id AS so,
           b.ts AS btime, s.ts AS stime, abs(epoch_us(s.ts) - epoch_us(b.ts)) AS gap
    FROM f b JOIN f s ON b.account_id = s.account_id AND b.symbol = s.symbol
    WHERE b.side = 'BUY' AND s.side = 'SELL' AND b.trade_id <> s.trade_id
      AND abs(epoch_us(s.ts) - epoch_us(b.ts)) <= 10000000
), h AS (
    SELECT *, (gap + 5000) // 10000 AS hundredths FROM p
)
SELECT 'WASH_TRADE_DETECTED' AS incident_type, 'CRITICAL' AS severity, account_id, symbol,
       COALESCE(bo, 'None') || ',' || COALESCE(so, 'None') AS order_id,
       bt || ',' || st AS trade_id,
       'Self-matching execution pattern on ' || symbol || ' within '
           || regexp_replace(CAST(hundredths // 100 AS VARCHAR) || '.' || lpad(CAST(hundredths % 100 AS VARCHAR), 2, '0'), '(\.\d)0$', '\1')
           || 's window.' AS violation_details
FROM h

-- Incident type counts per account_id from one cycle.
WITH o_keys AS (
    SELECT DISTINCT order_id, account_id, symbol, order_quantity, CAST(NULL AS DATE) AS incident_date FROM parent_orders
    WHERE true
), f_tot AS (
    SELECT order_id, SUM(executed_quantity) AS total
    FROM (SELECT DISTINCT * FROM fills) WHERE order_id IS NOT NULL GROUP BY order_id
), recon AS (
    SELECT o.*, CAST(COALESCE(f.total, 0) AS BIGINT) AS total FROM o_keys o LEFT JOIN f_tot f ON o.order_id = f.order_id
), inc_recon AS (
    SELECT CASE WHEN total = 0 THEN 'DROPPED_FILL_BREAK' ELSE 'VOLUME_DRIFT_MISMATCH' END AS incident_type,
           CASE WHEN total = 0 THEN 'HIGH' ELSE 'MEDIUM' END AS severity,
           account_id, symbol, order_id, CAST(NULL AS VARCHAR) AS trade_id,
           CASE WHEN total = 0
                THEN 'Order ' || COALESCE(order_id, 'None') || ' placed for ' || COALESCE(CAST(order_quantity AS VARCHAR), 'None')
                     || ' shares but 0 fills recorded in trade ledger.'
                ELSE 'Order quantity (' || CAST(order_quantity AS VARCHAR) || ') does not match executed total ('
                     || CAST(total AS VARCHAR) || '). Drift: ' || CAST(order_quantity - total AS VARCHAR) || ' units.'
           END AS violation_details,
           incident_date
    FROM recon WHERE total = 0 OR (order_quantity IS NOT NULL AND order_quantity <> total)
), legs AS (
    SELECT DISTINCT account_id, symbol, side, trade_id, order_id, execution_timestamp AS ts
    FROM fills
    WHERE account_id IS NOT NULL AND symbol IS NOT NULL AND execution_timestamp IS NOT NULL
), pairs AS (
    SELECT DISTINCT b.account_id, b.symbol, b.trade_id AS bt, s.trade_id AS st, b.order_id AS bo, s.order_id AS so,
           b.ts AS btime, s.ts AS stime, abs(epoch_us(s.ts) - epoch_us(b.ts)) AS gap
    FROM legs b JOIN legs s ON b.account_id = s.account_id AND b.symbol = s.symbol
    WHERE b.side = 'BUY' AND s.side = 'SELL' AND b.trade_id <> s.trade_id
      AND abs(epoch_us(s.ts) - epoch_us(b.ts)) <= 10000000
), inc_wash AS (
    SELECT 'WASH_TRADE_DETECTED' AS incident_type, 'CRITICAL' AS severity, account_id, symbol,
           COALESCE(bo, 'None') || ',' || COALESCE(so, 'None') AS order_id, bt || ',' || st AS trade_id,
           'Self-matching execution pattern on ' || symbol || ' within ' || regexp_replace(CAST(((gap + 5000) // 10000) // 100 AS VARCHAR) || '.' || lpad(CAST(((gap + 5000) // 10000) % 100 AS VARCHAR), 2, '0'), '(\.\d)0$', '\1') || 's window.' AS violation_details,
           CAST(least(btime, stime) AT TIME ZONE 'UTC' AS DATE) AS incident_date
    FROM pairs
), px_f AS (
    SELECT DISTINCT trade_id, order_id, account_id, symbol, execution_price FROM fills WHERE order_id IS NOT NULL
), px_o AS (
    SELECT DISTINCT order_id, limit_price, CAST(NULL AS DATE) AS incident_date FROM parent_orders
    WHERE order_id IS NOT NULL
), px AS (
    SELECT f.*, o.limit_price, o.incident_date,
           CAST(abs(f.execution_price - o.limit_price) * 100 AS HUGEINT) AS diff_cents,
           CAST(o.limit_price * 100 AS HUGEINT) AS limit_cents
    FROM px_f f JOIN px_o o ON f.order_id = o.order_id
    WHERE o.limit_price > 0 AND abs(f.execution_price - o.limit_price) > 0.10 * o.limit_price
), inc_price AS (
    SELECT 'OFF_MARKET_PRICE_SPIKE' AS incident_type, 'HIGH' AS severity, account_id, symbol, order_id, trade_id,
           'Execution price (' || regexp_replace(CAST(execution_price AS VARCHAR), '(\.\d)0$', '\1') || ') deviated by '
           || regexp_replace(CAST(((diff_cents * 20000 + limit_cents) // (2 * limit_cents)) // 100 AS VARCHAR) || '.' || lpad(CAST(((diff_cents * 20000 + limit_cents) // (2 * limit_cents)) % 100 AS VARCHAR), 2, '0'), '(\.\d)0$', '\1')
           || '% from limit price (' || regexp_replace(CAST(limit_price AS VARCHAR), '(\.\d)0$', '\1') || ').' AS violation_details,
           incident_date
    FROM px
), incidents AS (
    SELECT * FROM inc_recon UNION ALL SELECT * FROM inc_wash UNION ALL SELECT * FROM inc_price
)
SELECT account_id, COUNT(*) FILTER (WHERE incident_type = 'DROPPED_FILL_BREAK') AS dropped,
       COUNT(*) FILTER (WHERE incident_type = 'VOLUME_DRIFT_MISMATCH') AS drift,
       COUNT(*) FILTER (WHERE incident_type = 'WASH_TRADE_DETECTED') AS wash,
       COUNT(*) FILTER (WHERE incident_type = 'OFF_MARKET_PRICE_SPIKE') AS off_market,
       COUNT(*) AS total
FROM incidents GROUP BY account_id

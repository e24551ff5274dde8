-- Rows run sv-20260327-02 at 22:00 UTC adds after landing the feed's new trades into fills.
WITH m AS (
    SELECT DISTINCT ON (msg_seq) * FROM fill_feed ORDER BY msg_seq
), p AS (
    SELECT *,
           regexp_replace(executed_quantity, '^ +| +$', '', 'g') AS q_text,
           regexp_replace(execution_price, '^ +| +$', '', 'g') AS p_text,
           regexp_full_match(execution_timestamp,
               '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?|T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z)') AS ts_ok
    FROM m
), v AS (
    SELECT *,
           CASE WHEN regexp_full_match(q_text, '-?[0-9]+') THEN TRY_CAST(q_text AS BIGINT) END AS q_value,
           CASE WHEN regexp_full_match(p_text, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(p_text AS DECIMAL(15, 2)) END AS p_value,
           CASE WHEN ts_ok THEN timezone('UTC',
               try_strptime(replace(substr(execution_timestamp, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S')
               + to_microseconds(CAST(rpad(COALESCE(regexp_extract(execution_timestamp, '\.([0-9]{1,6})', 1), ''), 6, '0') AS BIGINT)))
           END AS ts_value,
           (trade_id IS NULL OR trade_id = '' OR order_id IS NULL OR order_id = ''
            OR account_id IS NULL OR account_id = '' OR symbol IS NULL OR symbol = '') AS missing,
           (side IS NOT NULL AND side NOT IN ('BUY', 'SELL')) AS bad_side
    FROM p
), checked AS (
    SELECT *, list_filter([CASE WHEN missing THEN 'missing_field' END, CASE WHEN bad_side THEN 'bad_side' END,
                           CASE WHEN q_value IS NULL THEN 'bad_quantity' END, CASE WHEN p_value IS NULL THEN 'bad_price' END,
                           CASE WHEN ts_value IS NULL THEN 'bad_timestamp' END], lambda x: x IS NOT NULL) AS reasons
    FROM v
), valid AS (
    SELECT msg_seq, received_at, trade_id, order_id, account_id, symbol, side, q_value AS executed_quantity,
           p_value AS execution_price, ts_value AS execution_timestamp
    FROM checked WHERE len(reasons) = 0
), new_trades AS (
    SELECT trade_id, order_id, account_id, symbol, side, executed_quantity, execution_price, execution_timestamp
    FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY msg_seq) AS rn
          FROM valid WHERE trade_id NOT IN (SELECT trade_id FROM fills WHERE trade_id IS NOT NULL))
    WHERE rn = 1
), all_fills AS (
    SELECT * FROM fills UNION ALL SELECT * FROM new_trades
), o_keys AS (
    SELECT DISTINCT order_id, account_id, symbol, order_quantity, CAST(NULL AS DATE) AS incident_date FROM parent_orders
    WHERE true
), f_tot AS (
    SELECT order_id, SUM(executed_quantity) AS total
    FROM (SELECT DISTINCT * FROM all_fills) WHERE order_id IS NOT NULL GROUP BY order_id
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
    FROM all_fills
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
    SELECT DISTINCT trade_id, order_id, account_id, symbol, execution_price FROM all_fills WHERE order_id IS NOT NULL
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
),
numbered AS (
    SELECT (SELECT COALESCE(MAX(violation_id), 0) FROM audit_ledger)
           + row_number() OVER (ORDER BY CASE WHEN incident_type IN ('DROPPED_FILL_BREAK', 'VOLUME_DRIFT_MISMATCH') THEN 0 WHEN incident_type = 'WASH_TRADE_DETECTED' THEN 1 ELSE 2 END, order_id NULLS FIRST, trade_id NULLS FIRST, violation_details NULLS FIRST, account_id NULLS FIRST, symbol NULLS FIRST, incident_type NULLS FIRST, severity NULLS FIRST) AS violation_id,
           incident_type, severity, account_id, symbol, order_id, trade_id, violation_details
    FROM incidents
)
SELECT CAST(violation_id AS BIGINT) AS violation_id, incident_type, severity, account_id, symbol, order_id, trade_id, violation_details,
       TIMESTAMPTZ '2026-03-27 22:00:00+00' AS detected_at, 'sv-20260327-02' AS run_id
FROM numbered
WHERE NOT EXISTS (SELECT 1 FROM audit_ledger WHERE run_id = 'sv-20260327-02')

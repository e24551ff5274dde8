-- The order log, fills and findings as one list of events, numbered and summed up with plain windows.
WITH named AS (
    SELECT DISTINCT unnest(string_split(order_id, ',')) AS named_order, violation_id, incident_type, account_id, symbol, detected_at
    FROM audit_ledger
), events AS (
    SELECT DISTINCT order_id, update_time AS event_time, update_type AS event, 1 AS source, update_id AS number, CAST(update_id AS VARCHAR) AS event_id,
           account_id, symbol, side, order_quantity AS quantity, limit_price AS price
    FROM order_updates
    UNION ALL
    SELECT DISTINCT order_id, execution_timestamp, 'FILL', 2, NULL, trade_id, account_id, symbol, side, executed_quantity, execution_price
    FROM fills WHERE order_id IS NOT NULL
    UNION ALL
    SELECT named_order, detected_at, incident_type, 3, violation_id, CAST(violation_id AS VARCHAR), account_id, symbol, NULL, NULL, NULL
    FROM named WHERE named_order NOT IN ('', 'None')
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY event_time NULLS LAST, source, number, event_id, quantity NULLS FIRST, price NULLS FIRST,
                 account_id NULLS FIRST, symbol NULLS FIRST, side NULLS FIRST
    ) AS event_number
    FROM events
)
SELECT order_id, event_number, event_time, event, event_id, account_id, symbol, side, quantity, price,
       CAST(coalesce(sum(CASE WHEN source = 2 THEN quantity END) OVER (PARTITION BY order_id ORDER BY event_number), 0) AS BIGINT) AS executed_so_far
FROM numbered

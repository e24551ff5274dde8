-- The fills store after upserting the latest valid message of every trade.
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
)
SELECT DISTINCT * FROM (
    SELECT * FROM fills WHERE trade_id NOT IN (SELECT trade_id FROM valid)
    UNION ALL
    SELECT trade_id, order_id, account_id, symbol, side, executed_quantity, execution_price, execution_timestamp
    FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY msg_seq DESC) AS rn FROM valid) WHERE rn = 1
)

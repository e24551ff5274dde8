-- Every order looked up in the log, the order table and the fills; columns compared one by one.
WITH ids AS (
    SELECT order_id FROM order_updates UNION SELECT order_id FROM parent_orders UNION SELECT order_id FROM fills
), t AS (
    SELECT * FROM order_updates WHERE update_type IN ('NEW', 'AMEND')
), cells AS (
    SELECT order_id, 1 AS n, 'account_id' AS c, account_id AS v, true AS logged FROM t UNION ALL SELECT order_id, 1, 'account_id', account_id, false FROM parent_orders
    UNION ALL SELECT order_id, 2, 'symbol', symbol, true FROM t UNION ALL SELECT order_id, 2, 'symbol', symbol, false FROM parent_orders
    UNION ALL SELECT order_id, 3, 'side', side, true FROM t UNION ALL SELECT order_id, 3, 'side', side, false FROM parent_orders
    UNION ALL SELECT order_id, 4, 'order_quantity', order_quantity::VARCHAR, true FROM t UNION ALL SELECT order_id, 4, 'order_quantity', order_quantity::VARCHAR, false FROM parent_orders
    UNION ALL SELECT order_id, 5, 'limit_price', limit_price::VARCHAR, true FROM t UNION ALL SELECT order_id, 5, 'limit_price', limit_price::VARCHAR, false FROM parent_orders
), differing AS (
    SELECT order_id, list(DISTINCT {'n': n, 'c': c}) AS found FROM cells p
    WHERE NOT logged AND v IS NOT NULL
      AND (order_id, n) IN (SELECT (order_id, n) FROM cells WHERE logged AND v IS NOT NULL)
      AND (order_id, n, v) NOT IN (SELECT (order_id, n, v) FROM cells WHERE logged AND v IS NOT NULL)
    GROUP BY order_id
), filled AS (
    SELECT order_id, count(*) AS fill_count, coalesce(sum(executed_quantity), 0)::BIGINT AS executed FROM (SELECT DISTINCT * FROM fills) GROUP BY order_id
), judged AS (
    SELECT order_id, order_id IN (SELECT order_id FROM order_updates) AS in_log, order_id IN (SELECT order_id FROM parent_orders) AS in_orders,
           coalesce([x.c FOR x IN list_sort(found)], []) AS differing, coalesce(fill_count, 0) AS fill_count, coalesce(executed, 0) AS executed_quantity
    FROM ids LEFT JOIN differing USING (order_id) LEFT JOIN filled USING (order_id) WHERE order_id IS NOT NULL
)
SELECT * FROM judged WHERE NOT in_log OR NOT in_orders OR len(differing) > 0

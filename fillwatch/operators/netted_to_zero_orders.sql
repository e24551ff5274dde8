-- Orders with quantity fills whose total nets to zero.
WITH o AS (
    SELECT DISTINCT order_id, account_id, symbol, order_quantity FROM parent_orders
), f AS (
    SELECT order_id, SUM(executed_quantity) AS total, COUNT(executed_quantity) AS priced
    FROM (SELECT DISTINCT * FROM fills)
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT o.order_id, o.account_id, o.symbol, o.order_quantity, f.priced AS fill_count
FROM o JOIN f ON o.order_id = f.order_id
WHERE f.priced > 0 AND f.total = 0

-- Seconds from placement to first and last fill per order with timed fills.
WITH o AS (
    SELECT DISTINCT order_id, account_id, symbol, order_quantity, order_timestamp FROM parent_orders
    WHERE order_id IS NOT NULL AND order_timestamp IS NOT NULL
), f AS (
    SELECT order_id, COUNT(*) AS fill_count, MIN(execution_timestamp) AS first_fill_time, MAX(execution_timestamp) AS last_fill_time
    FROM (SELECT DISTINCT * FROM fills)
    WHERE order_id IS NOT NULL AND execution_timestamp IS NOT NULL
    GROUP BY order_id
)
SELECT o.*, f.fill_count, f.first_fill_time, f.last_fill_time,
       (epoch_us(f.first_fill_time) - epoch_us(o.order_timestamp)) / 1e6 AS first_fill_seconds,
       (epoch_us(f.last_fill_time) - epoch_us(o.order_timestamp)) / 1e6 AS last_fill_seconds
FROM o JOIN f ON o.order_id = f.order_id

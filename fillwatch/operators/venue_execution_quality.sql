-- Orders joined with every fill; improvements averaged fill by fill.
WITH o AS (
    SELECT *, row_number() OVER () AS n FROM (SELECT DISTINCT * FROM order_updates WHERE update_type = 'NEW')
), f AS (SELECT DISTINCT * FROM fills), per_order AS (
    SELECT o.n, any_value(venue) AS venue, any_value(order_type) AS order_type, any_value(order_quantity) AS ordered, sum(executed_quantity) AS executed,
           any_value(o.order_id) IN (SELECT order_id FROM order_updates WHERE update_type = 'CANCEL') AS cancelled,
           (epoch_us(min(execution_timestamp) FILTER (executed_quantity > 0)) - epoch_us(any_value(update_time))) / 1e6 AS seconds
    FROM o LEFT JOIN f ON f.order_id = o.order_id GROUP BY o.n
), improved AS (
    SELECT venue, order_type, sum(q * gain) / sum(q) AS price_improvement FROM (
        SELECT venue, order_type, executed_quantity AS q, (limit_price - execution_price)::DOUBLE / limit_price * CASE o.side WHEN 'BUY' THEN 1 ELSE -1 END AS gain
        FROM o JOIN f ON f.order_id = o.order_id
        WHERE executed_quantity > 0 AND limit_price > 0 AND o.side IN ('BUY', 'SELL') AND execution_price IS NOT NULL) GROUP BY ALL
), grouped AS (
    SELECT venue, order_type, count(*) AS order_count, coalesce(sum(ordered), 0)::BIGINT AS ordered_quantity, coalesce(sum(executed), 0)::BIGINT AS executed_quantity,
           count(*) FILTER (coalesce(executed, 0) = 0) AS unfilled_count, count(*) FILTER (cancelled) AS cancelled_count, median(seconds) AS median_fill_seconds
    FROM per_order GROUP BY venue, order_type
)
SELECT g.*, price_improvement FROM grouped g
LEFT JOIN improved i ON i.venue IS NOT DISTINCT FROM g.venue AND i.order_type IS NOT DISTINCT FROM g.order_type

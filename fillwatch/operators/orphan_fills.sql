-- Distinct fills whose non-NULL order_id matches no order.
SELECT DISTINCT * FROM fills f
WHERE f.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM parent_orders o WHERE o.order_id = f.order_id)

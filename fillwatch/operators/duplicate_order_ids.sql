-- Order IDs on more than one row, with total and distinct row counts.
SELECT order_id, SUM(copies) AS row_count, COUNT(*) AS distinct_row_count
FROM (SELECT *, COUNT(*) AS copies FROM parent_orders GROUP BY ALL)
GROUP BY order_id HAVING SUM(copies) > 1

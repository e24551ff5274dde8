-- Trade IDs on more than one row, with total and distinct row counts.
SELECT trade_id, SUM(copies) AS row_count, COUNT(*) AS distinct_row_count
FROM (SELECT *, COUNT(*) AS copies FROM fills GROUP BY ALL)
GROUP BY trade_id HAVING SUM(copies) > 1

-- Ledger IDs on more than one row, with total and distinct row counts.
SELECT violation_id, SUM(copies) AS row_count, COUNT(*) AS distinct_row_count
FROM (SELECT *, COUNT(*) AS copies FROM audit_ledger GROUP BY ALL)
GROUP BY violation_id HAVING SUM(copies) > 1

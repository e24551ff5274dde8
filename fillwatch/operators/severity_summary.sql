-- Rows and distinct findings per run and severity.
SELECT run_id, severity, COUNT(*) AS row_count, COUNT(DISTINCT violation_id) AS finding_count
FROM audit_ledger GROUP BY run_id, severity

-- Accounts with findings in at least three runs.
SELECT account_id, COUNT(DISTINCT run_id) AS run_count, COUNT(DISTINCT violation_id) AS finding_count,
       COUNT(DISTINCT violation_id) FILTER (WHERE severity = 'CRITICAL') AS critical_count
FROM audit_ledger WHERE account_id IS NOT NULL
GROUP BY account_id HAVING COUNT(DISTINCT run_id) >= 3

-- Ledger severities outside LOW, MEDIUM, HIGH and CRITICAL (NULL is valid).
SELECT DISTINCT violation_id, severity FROM audit_ledger
WHERE severity IS NOT NULL AND severity NOT IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL')

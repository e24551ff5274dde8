-- The ledger with rows written twice collapsed.
SELECT DISTINCT * FROM audit_ledger

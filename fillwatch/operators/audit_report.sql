-- Six-column report of every ledger row.
SELECT violation_id, incident_type, severity, account_id, symbol, violation_details FROM audit_ledger

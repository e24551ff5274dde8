-- Distinct findings per UTC detection date and incident type.
SELECT CAST(detected_at AT TIME ZONE 'UTC' AS DATE) AS detected_date, incident_type, COUNT(DISTINCT violation_id) AS finding_count
FROM audit_ledger GROUP BY 1, 2

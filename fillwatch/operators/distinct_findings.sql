-- Findings collapsed across runs with first and last sighting.
SELECT incident_type, account_id, symbol, order_id, trade_id, COUNT(DISTINCT run_id) AS run_count,
       COUNT(DISTINCT violation_id) AS id_count, MIN(detected_at) AS first_detected_at, MAX(detected_at) AS last_detected_at
FROM audit_ledger GROUP BY incident_type, account_id, symbol, order_id, trade_id

-- Per run: rows, findings, ID and detection ranges, and whether the IDs are unbroken.
SELECT run_id, COUNT(*) AS row_count, COUNT(DISTINCT violation_id) AS id_count, MIN(violation_id) AS min_id,
       MAX(violation_id) AS max_id, MIN(detected_at) AS first_detected_at, MAX(detected_at) AS last_detected_at,
       COALESCE(MAX(violation_id) - MIN(violation_id) + 1 = COUNT(DISTINCT violation_id), false) AS contiguous
FROM audit_ledger GROUP BY run_id

-- One WARNING log line per ledger row, time in UTC with milliseconds.
SELECT violation_id, run_id,
       COALESCE(strftime(detected_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || ','
                || lpad(CAST(CAST(floor(epoch_us(detected_at) / 1000) AS BIGINT) % 1000 AS VARCHAR), 3, '0'), 'None')
       || ' | [WARNING] | [' || COALESCE(severity, 'None') || '] ' || COALESCE(incident_type, 'None')
       || ' | Account: ' || COALESCE(account_id, 'None') || ' | Details: ' || COALESCE(violation_details, 'None') AS line
FROM audit_ledger

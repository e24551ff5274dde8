-- Findings of the latest run that the run before it did not record.
WITH runs AS (
    SELECT run_id, row_number() OVER (ORDER BY MAX(detected_at) DESC, run_id DESC) AS age FROM audit_ledger GROUP BY run_id
), curr AS (
    SELECT incident_type, account_id, symbol, order_id, trade_id, COUNT(DISTINCT severity) AS severity_count
    FROM audit_ledger WHERE run_id = (SELECT run_id FROM runs WHERE age = 1)
    GROUP BY incident_type, account_id, symbol, order_id, trade_id
), prev AS (
    SELECT DISTINCT incident_type, account_id, symbol, order_id, trade_id
    FROM audit_ledger WHERE run_id = (SELECT run_id FROM runs WHERE age = 2)
)
SELECT * FROM curr c WHERE NOT EXISTS (
    SELECT 1 FROM prev p
    WHERE p.incident_type IS NOT DISTINCT FROM c.incident_type AND p.account_id IS NOT DISTINCT FROM c.account_id
      AND p.symbol IS NOT DISTINCT FROM c.symbol AND p.order_id IS NOT DISTINCT FROM c.order_id
      AND p.trade_id IS NOT DISTINCT FROM c.trade_id)

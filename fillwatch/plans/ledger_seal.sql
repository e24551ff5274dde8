-- Row digests, run digests over them in order, and the chain of seals as a recursion over the runs.
WITH RECURSIVE digests AS (
    SELECT run_id, detected_at, sha256(list_aggregate([
        CASE WHEN v IS NULL THEN '-' ELSE strlen(v) || ':' || v END FOR v IN [
            violation_id::VARCHAR, incident_type, severity, account_id, symbol, order_id, trade_id, violation_details,
            strftime(detected_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), run_id]
    ], 'string_agg', '')) AS digest
    FROM (SELECT DISTINCT * FROM audit_ledger)
), run_digests AS (
    SELECT run_id, count(*) AS row_count, sha256(string_agg(digest, '' ORDER BY digest)) AS run_digest,
           row_number() OVER (ORDER BY min(detected_at), run_id) AS n
    FROM digests GROUP BY run_id
), chain AS (
    SELECT *, sha256(run_digest) AS seal FROM run_digests WHERE n = 1
    UNION ALL
    SELECT r.*, sha256(c.seal || r.run_digest) FROM chain c JOIN run_digests r ON r.n = c.n + 1
)
SELECT run_id, row_count, run_digest, seal FROM chain

-- Accounts holding at least one percent of all fill rows, with exact counts.
SELECT account_id, COUNT(*) AS fill_count FROM fills
WHERE account_id IS NOT NULL
GROUP BY account_id
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM fills)

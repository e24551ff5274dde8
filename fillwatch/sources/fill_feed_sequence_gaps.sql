-- Runs of missing msg_seq values between consecutive received messages.
WITH s AS (
    SELECT msg_seq, MIN(received_at) AS t FROM fill_feed WHERE msg_seq IS NOT NULL GROUP BY msg_seq
), l AS (
    SELECT lag(msg_seq) OVER (ORDER BY msg_seq) AS a, msg_seq AS b, lag(t) OVER (ORDER BY msg_seq) AS ta, t AS tb FROM s
)
SELECT a + 1 AS first_missing, b - 1 AS last_missing, b - a - 1 AS missing_count, ta AS received_before, tb AS received_after
FROM l WHERE a IS NOT NULL AND b - a > 1

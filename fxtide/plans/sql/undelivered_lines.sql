-- Line-protocol lines none of whose write attempts was stored (status 204),
-- with the attempt count and the status and time of the last attempt.
SELECT line, count(*) AS n_attempts, arg_max(status, (sent_at, write_id)) AS last_status,
       max(sent_at) AS last_sent_at
FROM point_writes
GROUP BY line
HAVING NOT bool_or(status = 204)

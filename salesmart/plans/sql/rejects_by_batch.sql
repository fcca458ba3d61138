-- Rejected rows per export batch and reason with the batch's raw rows and the rejected share.
, pr AS (SELECT batch_id, reason, count(*) AS n FROM classified GROUP BY 1, 2),
t AS (SELECT batch_id, sum(n) AS total FROM pr GROUP BY 1)
SELECT pr.batch_id, pr.reason, CAST(pr.n AS BIGINT) AS rejected_rows, CAST(t.total AS BIGINT) AS batch_rows,
  CAST(CAST((2 * pr.n * 10000 + t.total) // (2 * t.total) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS reject_share_pct
FROM pr JOIN t ON pr.batch_id = t.batch_id
WHERE pr.reason IS NOT NULL

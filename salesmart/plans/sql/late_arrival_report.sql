-- Per export batch: rows, dated rows, rows more than seven days late and the largest lag.
, l AS (SELECT batch_id, exported_at, CAST(exported_at AS DATE) - sale_day AS lag FROM raw)
SELECT batch_id, min(exported_at) AS exported_at, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(lag) AS BIGINT) AS dated_rows, CAST(count(*) FILTER (WHERE lag > 7) AS BIGINT) AS late_rows,
  CAST(max(lag) AS INTEGER) AS max_lag_days
FROM l GROUP BY 1

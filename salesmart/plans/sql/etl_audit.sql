-- Raw, per-reason, clean and fact row counts of one load.
SELECT CAST(count(*) AS BIGINT) AS raw_rows,
  CAST(count(*) FILTER (WHERE reason = 'null_key') AS BIGINT) AS null_key,
  CAST(count(*) FILTER (WHERE reason = 'null_quantity') AS BIGINT) AS null_quantity,
  CAST(count(*) FILTER (WHERE reason = 'bad_quantity') AS BIGINT) AS bad_quantity,
  CAST(count(*) FILTER (WHERE reason = 'bad_date') AS BIGINT) AS bad_date,
  CAST(count(*) FILTER (WHERE reason IS NULL OR reason NOT IN ('null_key', 'null_quantity', 'bad_quantity', 'bad_date')) AS BIGINT) AS clean_rows,
  CAST(count(*) FILTER (WHERE reason = 'unknown_product') AS BIGINT) AS unknown_product,
  CAST(count(*) FILTER (WHERE reason = 'missing_rep') AS BIGINT) AS missing_rep,
  CAST(count(*) FILTER (WHERE reason = 'unknown_store') AS BIGINT) AS unknown_store,
  CAST(count(*) FILTER (WHERE reason = 'unknown_rep') AS BIGINT) AS unknown_rep,
  CAST(count(*) FILTER (WHERE reason = 'unknown_date') AS BIGINT) AS unknown_date,
  CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS fact_rows
FROM classified

-- standalone
-- Raw lines arriving more than once, with copies, batches and first and last batch.
SELECT sale_date, store_id, product_id, rep_id, quantity, discount_pct, ref_number,
  CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT batch_id) AS BIGINT) AS batches,
  min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM raw_sale_rows
GROUP BY sale_date, store_id, product_id, rep_id, quantity, discount_pct, ref_number
HAVING count(*) > 1

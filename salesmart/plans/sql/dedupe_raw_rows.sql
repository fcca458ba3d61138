-- standalone
-- One row per repeated raw line, with its earliest batch and that batch's export time.
SELECT min(batch_id) AS batch_id, arg_min(exported_at, batch_id) AS exported_at,
  sale_date, store_id, product_id, rep_id, quantity, discount_pct, ref_number
FROM raw_sale_rows
GROUP BY sale_date, store_id, product_id, rep_id, quantity, discount_pct, ref_number

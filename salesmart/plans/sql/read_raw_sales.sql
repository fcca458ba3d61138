-- standalone
-- The raw export exactly as read.
SELECT batch_id, exported_at, sale_date, store_id, product_id, rep_id, quantity, discount_pct, ref_number FROM raw_sale_rows

-- Raw rows that cannot become facts, unchanged, with the first rule they break.
SELECT batch_id, exported_at, sale_date, store_id, product_id, rep_id, quantity, discount_pct, ref_number, reason
FROM classified
WHERE reason IS NOT NULL

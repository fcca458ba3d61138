-- Clean, typed sale rows with their date key.
SELECT batch_id, sale_day AS sale_date, store_id, product_id, rep_id, clean_quantity AS quantity,
  clean_discount AS discount_pct, ref_number, date_id
FROM classified
WHERE reason IS NULL OR reason NOT IN ('null_key', 'null_quantity', 'bad_quantity', 'bad_date')

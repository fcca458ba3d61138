-- Orphan references from reps to stores and from clean sale rows to products, stores, reps and days.
, clean AS (
  SELECT * FROM classified
  WHERE reason IS NULL OR reason NOT IN ('null_key', 'null_quantity', 'bad_quantity', 'bad_date')
),
o AS (
  SELECT 'rep_home_store' AS relationship, store_id AS key_value FROM dim_sales_rep
  WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM dim_store)
  UNION ALL
  SELECT 'sale_product', product_id FROM clean WHERE product_id NOT IN (SELECT product_id FROM product_master)
  UNION ALL
  SELECT 'sale_store', store_id FROM clean WHERE store_id NOT IN (SELECT store_id FROM store_master)
  UNION ALL
  SELECT 'sale_rep', rep_id FROM clean WHERE rep_id IS NOT NULL AND rep_id NOT IN (SELECT rep_id FROM rep_master)
  UNION ALL
  SELECT 'sale_date', date_id FROM clean WHERE date_id NOT IN (SELECT date_id FROM dim_date)
)
SELECT relationship, CAST(key_value AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS rows FROM o GROUP BY 1, 2

-- Nulls in required dimension columns, one row per row and column.
, req AS (
  SELECT 'dim_store' AS table_name, store_id AS key_value, c AS column_name
  FROM dim_store, unnest([
    CASE WHEN store_code IS NULL THEN 'store_code' END, CASE WHEN store_name IS NULL THEN 'store_name' END,
    CASE WHEN city IS NULL THEN 'city' END, CASE WHEN province IS NULL THEN 'province' END,
    CASE WHEN region IS NULL THEN 'region' END, CASE WHEN store_type IS NULL THEN 'store_type' END]) t(c)
  UNION ALL
  SELECT 'dim_sales_rep', rep_id, c
  FROM dim_sales_rep, unnest([
    CASE WHEN rep_code IS NULL THEN 'rep_code' END, CASE WHEN rep_name IS NULL THEN 'rep_name' END,
    CASE WHEN store_id IS NULL THEN 'store_id' END, CASE WHEN monthly_quota IS NULL THEN 'monthly_quota' END]) t(c)
  UNION ALL
  SELECT 'dim_product', product_id, c
  FROM dim_product, unnest([
    CASE WHEN product_code IS NULL THEN 'product_code' END, CASE WHEN product_name IS NULL THEN 'product_name' END,
    CASE WHEN category IS NULL THEN 'category' END, CASE WHEN unit_cost IS NULL THEN 'unit_cost' END,
    CASE WHEN unit_price IS NULL THEN 'unit_price' END]) t(c)
)
SELECT table_name, CAST(key_value AS BIGINT) AS key_value, column_name FROM req WHERE column_name IS NOT NULL

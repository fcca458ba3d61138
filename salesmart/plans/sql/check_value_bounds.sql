-- Dimension text longer than its limit, in characters.
, b AS (
  SELECT 'dim_store' AS table_name, store_id AS key_value, x.c AS column_name, x.n AS length
  FROM dim_store, unnest([
    {'c': 'store_code', 'n': length(store_code), 'm': 20}, {'c': 'store_name', 'n': length(store_name), 'm': 100},
    {'c': 'city', 'n': length(city), 'm': 80}, {'c': 'province', 'n': length(province), 'm': 80},
    {'c': 'region', 'n': length(region), 'm': 50}]) t(x)
  WHERE x.n > x.m
  UNION ALL
  SELECT 'dim_sales_rep', rep_id, x.c, x.n
  FROM dim_sales_rep, unnest([
    {'c': 'rep_code', 'n': length(rep_code), 'm': 20}, {'c': 'rep_name', 'n': length(rep_name), 'm': 100}]) t(x)
  WHERE x.n > x.m
  UNION ALL
  SELECT 'dim_product', product_id, x.c, x.n
  FROM dim_product, unnest([
    {'c': 'product_code', 'n': length(product_code), 'm': 20}, {'c': 'product_name', 'n': length(product_name), 'm': 150},
    {'c': 'category', 'n': length(category), 'm': 80}, {'c': 'subcategory', 'n': length(subcategory), 'm': 80},
    {'c': 'brand', 'n': length(brand), 'm': 80}]) t(x)
  WHERE x.n > x.m
)
SELECT table_name, CAST(key_value AS BIGINT) AS key_value, column_name, CAST(length AS INTEGER) AS length FROM b

-- Business codes held by two or more rows of a dimension.
SELECT 'dim_store' AS table_name, 'store_code' AS column_name, store_code AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM dim_store GROUP BY store_code HAVING count(*) > 1
UNION ALL
SELECT 'dim_sales_rep', 'rep_code', rep_code, CAST(count(*) AS BIGINT) FROM dim_sales_rep GROUP BY rep_code HAVING count(*) > 1
UNION ALL
SELECT 'dim_product', 'product_code', product_code, CAST(count(*) AS BIGINT) FROM dim_product GROUP BY product_code HAVING count(*) > 1

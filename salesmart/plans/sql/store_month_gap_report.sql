-- Months without sales between each store's first and last month with sales.
, p AS (
  SELECT DISTINCT f.store_id, CAST(d.fiscal_year AS INTEGER) * 12 + CAST(d.month_number AS INTEGER) - 1 AS m
  FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id
),
s AS (SELECT store_id, min(m) AS lo, max(m) AS hi FROM p GROUP BY 1),
g AS (SELECT store_id, unnest(range(lo + 1, hi)) AS m FROM s WHERE hi - lo > 1)
SELECT g.store_id, CAST(g.m // 12 AS INTEGER) AS fiscal_year, CAST(g.m % 12 + 1 AS INTEGER) AS month_number
FROM g ANTI JOIN p ON g.store_id = p.store_id AND g.m = p.m

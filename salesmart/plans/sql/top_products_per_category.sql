-- Products with dense revenue rank up to 3 inside their category.
, p AS (
  SELECT d.category, f.product_id, d.product_name, sum(f.net_revenue) AS net, sum(f.quantity) AS units
  FROM fact_sales f JOIN dim_product d ON f.product_id = d.product_id
  GROUP BY ALL
),
r AS (SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY net DESC NULLS LAST) AS rk FROM p)
SELECT category, product_id, product_name, CAST(net AS DECIMAL(24,2)) AS net_revenue,
  CAST(units AS BIGINT) AS units_sold, CAST(rk AS INTEGER) AS category_rank
FROM r WHERE rk <= 3

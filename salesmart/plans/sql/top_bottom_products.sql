-- Products with dense revenue rank up to 10, and above (products - 10), as two tiers.
, p AS (
  SELECT f.product_id, d.product_name, d.category, sum(f.net_revenue) AS net, sum(f.quantity) AS units
  FROM fact_sales f JOIN dim_product d ON f.product_id = d.product_id
  GROUP BY ALL
),
r AS (SELECT *, dense_rank() OVER (ORDER BY net DESC NULLS LAST) AS rk, count(*) OVER () AS n FROM p)
SELECT 'Top 10' AS tier, product_id, product_name, category, CAST(net AS DECIMAL(24,2)) AS net_revenue,
  CAST(units AS BIGINT) AS units_sold, CAST(rk AS INTEGER) AS revenue_rank
FROM r WHERE rk <= 10
UNION ALL
SELECT 'Bottom 10', product_id, product_name, category, CAST(net AS DECIMAL(24,2)),
  CAST(units AS BIGINT), CAST(rk AS INTEGER)
FROM r WHERE rk > n - 10

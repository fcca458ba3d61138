-- Net revenue of each category within each region, with share and rank in the region.
, c AS (
  SELECT s.region, p.category, sum(f.net_revenue) AS net, sum(f.quantity) AS units
  FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY 1, 2
),
t AS (SELECT *, sum(net) OVER (PARTITION BY region) AS tot FROM c)
SELECT region, category, CAST(net AS DECIMAL(24,2)) AS net_revenue, CAST(units AS BIGINT) AS units_sold,
  CASE WHEN (tot) <> 0 THEN CAST(CAST(sign(net) * sign(tot) * ((2 * abs(CAST((net) * 100 AS HUGEINT)) * 10000 + abs(CAST((tot) * 100 AS HUGEINT))) // (2 * abs(CAST((tot) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS region_share_pct,
  CAST(rank() OVER (PARTITION BY region ORDER BY net DESC NULLS LAST) AS INTEGER) AS rank_in_region
FROM t

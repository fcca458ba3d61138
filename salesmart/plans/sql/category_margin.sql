-- Revenue, units, profit and margin per category.
, c AS (
  SELECT d.category, sum(f.net_revenue) AS net, sum(f.quantity) AS units, sum(f.gross_profit) AS profit
  FROM fact_sales f JOIN dim_product d ON f.product_id = d.product_id
  GROUP BY 1
)
SELECT category, CAST(net AS DECIMAL(24,2)) AS net_revenue, CAST(units AS BIGINT) AS units_sold,
  CAST(profit AS DECIMAL(24,2)) AS gross_profit, CASE WHEN (net) <> 0 THEN CAST(CAST(sign(profit) * sign(net) * ((2 * abs(CAST((profit) * 100 AS HUGEINT)) * 10000 + abs(CAST((net) * 100 AS HUGEINT))) // (2 * abs(CAST((net) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS margin_pct
FROM c

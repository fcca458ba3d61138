-- Category and subcategory totals with subtotals and a grand total; nulls and subtotals share labels.
, r AS (
  SELECT p.category, p.subcategory, sum(f.net_revenue) AS net, sum(f.quantity) AS units,
         sum(f.gross_profit) AS profit, sum(f.unit_price) AS ps, count(f.unit_price) AS pn
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY ROLLUP (p.category, p.subcategory)
)
SELECT coalesce(category, '[ ALL CATEGORIES ]') AS category,
  coalesce(subcategory, '[ ALL SUBCATEGORIES ]') AS subcategory,
  CAST(net AS DECIMAL(24,2)) AS net_revenue, CAST(units AS BIGINT) AS units_sold,
  CAST(profit AS DECIMAL(24,2)) AS gross_profit,
  CASE WHEN pn > 0 THEN CAST(CAST(sign(ps) * ((2 * abs(CAST(ps * 100 AS HUGEINT)) + pn) // (2 * pn)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS avg_unit_price
FROM r

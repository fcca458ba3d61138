-- Monthly line count, units, net revenue, gross profit and margin.
, m AS (
  SELECT d.fiscal_year, d.month_number, d.month_name, count(*) AS n, sum(f.quantity) AS units,
         sum(f.net_revenue) AS net, sum(f.gross_profit) AS profit
  FROM fact_sales f JOIN dim_date d USING (date_id)
  GROUP BY ALL
)
SELECT CAST(fiscal_year AS INTEGER) AS fiscal_year, month_name, CAST(month_number AS INTEGER) AS month_number,
  CAST(n AS BIGINT) AS total_transactions, CAST(units AS BIGINT) AS units_sold,
  CAST(net AS DECIMAL(24,2)) AS net_revenue, CAST(profit AS DECIMAL(24,2)) AS gross_profit,
  CASE WHEN net <> 0 THEN CAST(CAST(sign(profit) * sign(net) * ((2 * abs(CAST(profit * 100 AS HUGEINT)) * 10000 + abs(CAST(net * 100 AS HUGEINT))) // (2 * abs(CAST(net * 100 AS HUGEINT)))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS margin_pct
FROM m
ORDER BY fiscal_year, month_number

-- Daily per-store lines, distinct transactions, units, revenue and profit.
SELECT f.store_id, d.full_date, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(DISTINCT f.transaction_ref) AS BIGINT) AS transactions, CAST(sum(f.quantity) AS BIGINT) AS units_sold,
  CAST(sum(f.net_revenue) AS DECIMAL(24,2)) AS net_revenue, CAST(sum(f.gross_profit) AS DECIMAL(24,2)) AS gross_profit
FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id
GROUP BY 1, 2

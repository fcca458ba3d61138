-- Units, revenue and profit by year, month, region and category.
SELECT CAST(d.fiscal_year AS INTEGER) AS fiscal_year, CAST(d.month_number AS INTEGER) AS month_number,
  s.region, p.category, CAST(sum(f.quantity) AS BIGINT) AS units_sold,
  CAST(sum(f.net_revenue) AS DECIMAL(24,2)) AS net_revenue, CAST(sum(f.gross_profit) AS DECIMAL(24,2)) AS gross_profit
FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id JOIN dim_store s ON f.store_id = s.store_id
JOIN dim_product p ON f.product_id = p.product_id
GROUP BY 1, 2, 3, 4

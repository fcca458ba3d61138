-- Each store name's monthly revenue beside its next month with sales.
, m AS (
  SELECT s.store_name, CAST(d.fiscal_year AS INTEGER) AS fy, CAST(d.month_number AS INTEGER) AS mn,
         sum(f.net_revenue) AS rev
  FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id JOIN dim_date d ON f.date_id = d.date_id
  GROUP BY ALL
)
SELECT store_name, fy AS fiscal_year, mn AS month_number, CAST(rev AS DECIMAL(24,2)) AS revenue,
  lead(fy) OVER w AS next_fiscal_year, lead(mn) OVER w AS next_month_number,
  CAST(lead(rev) OVER w AS DECIMAL(24,2)) AS next_month_revenue
FROM m
WINDOW w AS (PARTITION BY store_name ORDER BY fy, mn)

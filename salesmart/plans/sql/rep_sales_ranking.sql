-- Reps ranked by total net revenue over all stores and months.
, r AS (
  SELECT f.rep_id, sum(f.net_revenue) AS rev, sum(f.quantity) AS units,
    count(DISTINCT (d.fiscal_year, d.month_number)) AS months
  FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id
  GROUP BY 1
)
SELECT r.rep_id, s.rep_name, s.store_id AS home_store_id, CAST(rev AS DECIMAL(24,2)) AS total_sales,
  CAST(units AS BIGINT) AS units_sold, CAST(months AS INTEGER) AS active_months,
  CAST(rank() OVER (ORDER BY rev DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM r JOIN dim_sales_rep s ON r.rep_id = s.rep_id

-- Baskets (a reference at one store on one day) per store and month.
, b AS (
  SELECT f.store_id, CAST(d.fiscal_year AS INTEGER) AS fy, CAST(d.month_number AS INTEGER) AS mn, d.full_date,
    f.transaction_ref, count(*) AS n, sum(f.net_revenue) AS rev
  FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id
  WHERE f.transaction_ref IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5
),
m AS (
  SELECT store_id, fy, mn, count(*) AS baskets, sum(n) AS lines, sum(rev) AS rev, count(rev) AS priced, max(rev) AS mx
  FROM b GROUP BY 1, 2, 3
)
SELECT store_id, fy AS fiscal_year, mn AS month_number, CAST(baskets AS BIGINT) AS baskets, CAST(lines AS BIGINT) AS lines,
  CAST(CAST((2 * lines * 100 + baskets) // (2 * baskets) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS avg_lines_per_basket,
  CASE WHEN priced > 0 THEN CAST(CAST(sign(rev) * ((2 * abs(CAST(rev * 100 AS HUGEINT)) + priced) // (2 * priced)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(24,2)) END AS avg_basket_revenue,
  CAST(mx AS DECIMAL(24,2)) AS max_basket_revenue
FROM m

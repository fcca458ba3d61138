-- Each month's revenue against the same month one year before.
, m AS (
  SELECT CAST(d.fiscal_year AS INTEGER) AS fy, CAST(d.month_number AS INTEGER) AS mn, sum(f.net_revenue) AS rev
  FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id
  GROUP BY 1, 2
),
j AS (SELECT a.fy, a.mn, a.rev, b.rev AS prev FROM m a LEFT JOIN m b ON b.fy = a.fy - 1 AND b.mn = a.mn)
SELECT fy AS fiscal_year, mn AS month_number, CAST(rev AS DECIMAL(24,2)) AS revenue,
  CAST(prev AS DECIMAL(24,2)) AS prev_year_revenue, CASE WHEN (prev) <> 0 THEN CAST(CAST(sign(rev - prev) * sign(prev) * ((2 * abs(CAST((rev - prev) * 100 AS HUGEINT)) * 10000 + abs(CAST((prev) * 100 AS HUGEINT))) // (2 * abs(CAST((prev) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS yoy_growth_pct
FROM j

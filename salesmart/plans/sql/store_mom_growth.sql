-- Month-over-month growth and three-row rolling average per store name.
, m AS (
  SELECT s.store_name, CAST(d.fiscal_year AS INTEGER) AS fy, CAST(d.month_number AS INTEGER) AS mn,
         sum(f.net_revenue) AS rev
  FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id JOIN dim_date d ON f.date_id = d.date_id
  GROUP BY ALL
),
w AS (
  SELECT *, lag(rev) OVER (PARTITION BY store_name ORDER BY fy, mn) AS prev,
    sum(rev) OVER (PARTITION BY store_name ORDER BY fy, mn ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
    count(rev) OVER (PARTITION BY store_name ORDER BY fy, mn ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS c3
  FROM m
)
SELECT store_name, fy AS fiscal_year, mn AS month_number, CAST(rev AS DECIMAL(24,2)) AS revenue,
  CAST(prev AS DECIMAL(24,2)) AS prev_month,
  CASE WHEN (prev) <> 0 THEN CAST(CAST(sign(rev - prev) * sign(prev) * ((2 * abs(CAST((rev - prev) * 100 AS HUGEINT)) * 10000 + abs(CAST((prev) * 100 AS HUGEINT))) // (2 * abs(CAST((prev) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS mom_growth_pct,
  CASE WHEN c3 > 0 THEN CAST(CAST(sign(s3) * ((2 * abs(CAST(s3 * 100 AS HUGEINT)) + c3) // (2 * c3)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(24,2)) END AS rolling_3m_avg
FROM w

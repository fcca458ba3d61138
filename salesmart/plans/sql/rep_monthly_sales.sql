-- Each rep's all-store monthly revenue against the quota, with attainment and status.
, m AS (
  SELECT f.rep_id, CAST(d.fiscal_year AS INTEGER) AS fy, CAST(d.month_number AS INTEGER) AS mn,
         r.monthly_quota AS q, sum(f.net_revenue) AS a
  FROM fact_sales f JOIN dim_sales_rep r ON f.rep_id = r.rep_id JOIN dim_date d ON f.date_id = d.date_id
  GROUP BY ALL
)
SELECT rep_id, fy AS fiscal_year, mn AS month_number, q AS monthly_quota, CAST(a AS DECIMAL(24,2)) AS actual_sales,
  CASE WHEN q <> 0 THEN CAST(CAST(sign(a) * sign(q) * ((2 * abs(CAST(a * 100 AS HUGEINT)) * 1000 + abs(CAST(q * 100 AS HUGEINT))) // (2 * abs(CAST(q * 100 AS HUGEINT)))) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(12,1)) END AS quota_attainment_pct,
  CASE WHEN a >= q * 1.1 THEN '🏆 Exceeded' WHEN a >= q THEN '✅ Met Quota'
       WHEN a >= q * 0.9 THEN '⚠️  Near Quota' ELSE '🔴 Below Quota' END AS quota_status
FROM m

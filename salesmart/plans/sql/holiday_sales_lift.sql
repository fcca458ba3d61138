-- Average daily revenue on holidays against other days, per region.
, dd AS (
  SELECT s.region, d.full_date, sum(f.net_revenue) AS rev
  FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id JOIN dim_date d ON f.date_id = d.date_id
  WHERE s.region IS NOT NULL
  GROUP BY 1, 2
),
fl AS (
  SELECT dd.*, EXISTS (SELECT 1 FROM holiday_dates h WHERE h.holiday_date = dd.full_date
                       AND (h.region IS NULL OR h.region = dd.region)) AS hol
  FROM dd
),
a AS (
  SELECT region, count(*) FILTER (WHERE hol) AS hd, count(*) FILTER (WHERE NOT hol) AS rd,
    sum(rev) FILTER (WHERE hol) AS hs, sum(rev) FILTER (WHERE NOT hol) AS rs
  FROM fl GROUP BY 1
),
b AS (
  SELECT region, hd, rd,
    CASE WHEN hd > 0 THEN CAST(CAST(sign(hs) * ((2 * abs(CAST(hs * 100 AS HUGEINT)) + hd) // (2 * hd)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(24,2)) END AS havg,
    CASE WHEN rd > 0 THEN CAST(CAST(sign(rs) * ((2 * abs(CAST(rs * 100 AS HUGEINT)) + rd) // (2 * rd)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(24,2)) END AS ravg
  FROM a
)
SELECT region, CAST(hd AS INTEGER) AS holiday_days, CAST(rd AS INTEGER) AS regular_days,
  havg AS holiday_avg_revenue, ravg AS regular_avg_revenue,
  CASE WHEN ravg <> 0 THEN CAST(CAST(sign(havg - ravg) * sign(ravg) * ((2 * abs(CAST((havg - ravg) * 100 AS HUGEINT)) * 10000 + abs(CAST(ravg * 100 AS HUGEINT))) // (2 * abs(CAST(ravg * 100 AS HUGEINT)))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS lift_pct
FROM b

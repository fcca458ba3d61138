-- Discounted versus full-price lines and revenue per region.
, r AS (
  SELECT s.region,
    count(*) FILTER (WHERE f.discount_pct > 0) AS dl,
    count(*) FILTER (WHERE f.discount_pct = 0) AS fl,
    coalesce(sum(f.net_revenue) FILTER (WHERE f.discount_pct > 0), 0) AS dr,
    coalesce(sum(f.net_revenue) FILTER (WHERE f.discount_pct = 0), 0) AS fr
  FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id
  GROUP BY 1
)
SELECT region, CAST(dl AS BIGINT) AS discounted_lines, CAST(fl AS BIGINT) AS full_price_lines,
  CAST(dr AS DECIMAL(24,2)) AS discounted_revenue, CAST(fr AS DECIMAL(24,2)) AS full_price_revenue,
  CASE WHEN (dr + fr) <> 0 THEN CAST(CAST(sign(dr) * sign(dr + fr) * ((2 * abs(CAST((dr) * 100 AS HUGEINT)) * 10000 + abs(CAST((dr + fr) * 100 AS HUGEINT))) // (2 * abs(CAST((dr + fr) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS discounted_share_pct
FROM r

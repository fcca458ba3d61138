-- Regions ranked by net revenue with share of the total and a running total.
, reg AS (
  SELECT s.region, sum(f.net_revenue) AS rev, sum(f.quantity) AS units
  FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id
  GROUP BY s.region
),
t AS (SELECT *, sum(rev) OVER () AS tot FROM reg)
SELECT region, CAST(rev AS DECIMAL(24,2)) AS total_revenue, CAST(units AS BIGINT) AS total_units,
  CAST(rank() OVER (ORDER BY rev DESC NULLS LAST) AS INTEGER) AS revenue_rank,
  CASE WHEN (tot) <> 0 THEN CAST(CAST(sign(rev) * sign(tot) * ((2 * abs(CAST((rev) * 100 AS HUGEINT)) * 10000 + abs(CAST((tot) * 100 AS HUGEINT))) // (2 * abs(CAST((tot) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS revenue_share_pct,
  CAST(sum(rev) OVER (ORDER BY rev DESC NULLS LAST, region ASC NULLS LAST
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(24,2)) AS running_total
FROM t

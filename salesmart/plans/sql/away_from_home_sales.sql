-- Share of each rep's revenue sold away from the rep's home store.
, a AS (
  SELECT f.rep_id, r.store_id AS home, sum(f.net_revenue) AS tot,
    count(*) FILTER (WHERE f.store_id IS DISTINCT FROM r.store_id) AS al,
    coalesce(sum(f.net_revenue) FILTER (WHERE f.store_id IS DISTINCT FROM r.store_id), 0) AS asales
  FROM fact_sales f JOIN dim_sales_rep r ON f.rep_id = r.rep_id
  GROUP BY 1, 2
)
SELECT rep_id, home AS home_store_id, CAST(tot AS DECIMAL(24,2)) AS total_sales, CAST(al AS BIGINT) AS away_lines,
  CAST(asales AS DECIMAL(24,2)) AS away_sales, CASE WHEN (tot) <> 0 THEN CAST(CAST(sign(asales) * sign(tot) * ((2 * abs(CAST((asales) * 100 AS HUGEINT)) * 10000 + abs(CAST((tot) * 100 AS HUGEINT))) // (2 * abs(CAST((tot) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS away_share_pct
FROM a

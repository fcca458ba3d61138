-- Revenue, share and rank per month, pooling years.
, p AS (
  SELECT CAST(d.month_number AS INTEGER) AS month_number, d.month_name, sum(f.net_revenue) AS net, sum(f.quantity) AS units
  FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id
  GROUP BY 1, 2
),
t AS (SELECT *, sum(net) OVER () AS tot FROM p)
SELECT month_number, month_name, CAST(net AS DECIMAL(24,2)) AS net_revenue, CAST(units AS BIGINT) AS units_sold,
  CASE WHEN (tot) <> 0 THEN CAST(CAST(sign(net) * sign(tot) * ((2 * abs(CAST((net) * 100 AS HUGEINT)) * 10000 + abs(CAST((tot) * 100 AS HUGEINT))) // (2 * abs(CAST((tot) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS revenue_share_pct,
  CAST(rank() OVER (ORDER BY net DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM t

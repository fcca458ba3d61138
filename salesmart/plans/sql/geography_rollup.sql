-- Revenue, units and selling stores by region, province and city with subtotals.
SELECT CASE GROUPING(s.region, s.province, s.city) WHEN 0 THEN 'city' WHEN 1 THEN 'province'
            WHEN 3 THEN 'region' ELSE 'total' END AS level,
  s.region, s.province, s.city, CAST(sum(f.net_revenue) AS DECIMAL(24,2)) AS net_revenue,
  CAST(sum(f.quantity) AS BIGINT) AS units_sold, CAST(count(DISTINCT f.store_id) AS INTEGER) AS stores
FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id
GROUP BY ROLLUP (s.region, s.province, s.city)

-- Totals per transaction reference with its distinct stores and days.
SELECT f.transaction_ref, CAST(count(*) AS BIGINT) AS lines, CAST(sum(f.quantity) AS BIGINT) AS units_sold,
  CAST(sum(f.net_revenue) AS DECIMAL(24,2)) AS net_revenue, CAST(count(DISTINCT f.store_id) AS INTEGER) AS stores,
  CAST(count(DISTINCT d.full_date) AS INTEGER) AS days, min(d.full_date) AS first_date
FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id
WHERE f.transaction_ref IS NOT NULL
GROUP BY 1

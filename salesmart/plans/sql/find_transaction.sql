-- All lines of the transaction with the most of them.
, t AS (
  SELECT transaction_ref FROM fact_sales WHERE transaction_ref IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, encode(transaction_ref) LIMIT 1
)
SELECT f.transaction_ref, CAST(strptime(CAST(f.date_id AS VARCHAR), '%Y%m%d') AS DATE) AS sale_date, f.store_id, s.store_name, r.rep_name,
  f.product_id, p.product_name, f.quantity, f.unit_price, f.discount_pct, f.net_revenue
FROM fact_sales f JOIN t ON f.transaction_ref = t.transaction_ref
  JOIN dim_store s ON f.store_id = s.store_id JOIN dim_sales_rep r ON f.rep_id = r.rep_id JOIN dim_product p ON f.product_id = p.product_id

-- The star a load of the raw export produces: typed raw rows, the first rule each breaks,
-- the dimensions and the loaded facts. Tables are read as views named after the input tables.
raw AS (
  SELECT r.*,
    CASE WHEN regexp_full_match(trim(r.sale_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
      THEN coalesce(try_strptime(trim(r.sale_date), '%Y-%m-%d'),
                    try_strptime(trim(r.sale_date), '%Y-%m-%d %H:%M:%S'))::DATE END AS sale_day
  FROM raw_sale_rows r
),
dim_date AS (
  SELECT
    CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id,
    CAST(d AS DATE) AS full_date,
    CAST(isodow(d) AS TINYINT) AS day_of_week,
    dayname(d) AS day_name,
    CAST(week(d) AS TINYINT) AS week_number,
    CAST(month(d) AS TINYINT) AS month_number,
    monthname(d) AS month_name,
    CAST(quarter(d) AS TINYINT) AS quarter,
    CAST(year(d) AS SMALLINT) AS fiscal_year,
    isodow(d) >= 6 AS is_weekend,
    CAST(d AS DATE) IN (SELECT holiday_date FROM holiday_dates WHERE region IS NULL) AS is_holiday
  FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
),
dim_store AS (
  SELECT store_id, store_code, store_name, city, province, region, store_type, opened_date,
         coalesce(is_active, true) AS is_active
  FROM store_master
),
dim_sales_rep AS (
  SELECT rep_id, rep_code, rep_name, store_id, hire_date, monthly_quota, coalesce(is_active, true) AS is_active
  FROM rep_master
),
dim_product AS (
  SELECT product_id, product_code, product_name, category, subcategory, brand, unit_cost, unit_price,
         coalesce(is_active, true) AS is_active
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS rn FROM product_master)
  WHERE rn = 1
),
classified AS (
  SELECT r.*,
    CASE
      WHEN r.sale_date IS NULL OR trim(r.sale_date) = '' OR r.store_id IS NULL OR r.product_id IS NULL THEN 'null_key'
      WHEN r.quantity IS NULL OR isnan(r.quantity) THEN 'null_quantity'
      WHEN NOT (r.quantity > 0) THEN 'bad_quantity'
      WHEN r.sale_day IS NULL THEN 'bad_date'
      WHEN p.product_id IS NULL THEN 'unknown_product'
      WHEN r.rep_id IS NULL THEN 'missing_rep'
      WHEN s.store_id IS NULL THEN 'unknown_store'
      WHEN rp.rep_id IS NULL THEN 'unknown_rep'
      WHEN r.sale_day NOT BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' THEN 'unknown_date'
    END AS reason,
    CAST(year(r.sale_day) * 10000 + month(r.sale_day) * 100 + day(r.sale_day) AS INTEGER) AS date_id,
    TRY_CAST(trunc(r.quantity) AS INTEGER) AS clean_quantity,
    CAST(CASE WHEN isnan(r.discount_pct) THEN NULL
              WHEN r.discount_pct < 0 THEN 0
              WHEN r.discount_pct > 50 THEN 50
              ELSE r.discount_pct END AS DECIMAL(5,2)) AS clean_discount,
    p.unit_price AS cur_price,
    p.unit_cost AS cur_cost
  FROM raw r
  LEFT JOIN dim_product p ON r.product_id = p.product_id
  LEFT JOIN store_master s ON r.store_id = s.store_id
  LEFT JOIN rep_master rp ON r.rep_id = rp.rep_id
),
fact_sales AS (
  SELECT
    date_id,
    product_id,
    store_id,
    rep_id,
    ref_number AS transaction_ref,
    clean_quantity AS quantity,
    cur_price AS unit_price,
    cur_cost AS unit_cost,
    clean_discount AS discount_pct,
    CAST(CAST(clean_quantity AS DECIMAL(10,0)) * cur_price AS DECIMAL(14,2)) AS gross_revenue,
    CAST(round(CAST(clean_quantity AS DECIMAL(10,0)) * cur_price * (100 - clean_discount) * 0.01, 2) AS DECIMAL(14,2)) AS net_revenue,
    CAST(CAST(clean_quantity AS DECIMAL(10,0)) * (cur_price - cur_cost) AS DECIMAL(14,2)) AS gross_profit
  FROM classified
  WHERE reason IS NULL
)

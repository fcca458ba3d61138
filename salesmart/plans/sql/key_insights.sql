-- Headline facts: top-two region share, top category by revenue, units and margin, top rep.
, tot AS (SELECT sum(net_revenue) AS t FROM fact_sales),
reg AS (
  SELECT s.region, sum(f.net_revenue) AS rev FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id
  WHERE s.region IS NOT NULL GROUP BY 1
),
top2 AS (SELECT * FROM reg ORDER BY rev DESC NULLS LAST, region LIMIT 2),
two AS (SELECT count(*) AS n, string_agg(region, ' & ' ORDER BY rev DESC NULLS LAST, region) AS subj, sum(rev) AS rev FROM top2),
cat AS (
  SELECT p.category, sum(f.net_revenue) AS rev, sum(f.quantity) AS units, sum(f.gross_profit) AS profit
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
  WHERE p.category IS NOT NULL GROUP BY 1
),
catm AS (SELECT *, CASE WHEN (rev) <> 0 THEN CAST(CAST(sign(profit) * sign(rev) * ((2 * abs(CAST((profit) * 100 AS HUGEINT)) * 10000 + abs(CAST((rev) * 100 AS HUGEINT))) // (2 * abs(CAST((rev) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS margin FROM cat),
rep AS (
  SELECT f.rep_id, r.rep_name, sum(f.net_revenue) AS rev FROM fact_sales f JOIN dim_sales_rep r ON f.rep_id = r.rep_id
  WHERE r.rep_name IS NOT NULL GROUP BY 1, 2
)
SELECT 'top_two_regions_share' AS insight, CASE WHEN n = 2 THEN subj END AS subject,
  CAST(CASE WHEN n = 2 THEN CASE WHEN ((SELECT t FROM tot)) <> 0 THEN CAST(CAST(sign(rev) * sign((SELECT t FROM tot)) * ((2 * abs(CAST((rev) * 100 AS HUGEINT)) * 10000 + abs(CAST(((SELECT t FROM tot)) * 100 AS HUGEINT))) // (2 * abs(CAST(((SELECT t FROM tot)) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END END AS DECIMAL(24,2)) AS value FROM two
UNION ALL
SELECT 'top_category_by_revenue', (SELECT category FROM catm ORDER BY rev DESC NULLS LAST, category LIMIT 1),
  (SELECT CAST(rev AS DECIMAL(24,2)) FROM catm ORDER BY rev DESC NULLS LAST, category LIMIT 1)
UNION ALL
SELECT 'top_category_by_units', (SELECT category FROM catm ORDER BY units DESC NULLS LAST, category LIMIT 1),
  (SELECT CAST(units AS DECIMAL(24,2)) FROM catm ORDER BY units DESC NULLS LAST, category LIMIT 1)
UNION ALL
SELECT 'top_category_by_margin', (SELECT category FROM catm ORDER BY margin DESC NULLS LAST, category LIMIT 1),
  (SELECT CAST(margin AS DECIMAL(24,2)) FROM catm ORDER BY margin DESC NULLS LAST, category LIMIT 1)
UNION ALL
SELECT 'top_rep_by_sales', (SELECT rep_name FROM rep ORDER BY rev DESC NULLS LAST, rep_name, rep_id LIMIT 1),
  (SELECT CAST(rev AS DECIMAL(24,2)) FROM rep ORDER BY rev DESC NULLS LAST, rep_name, rep_id LIMIT 1)

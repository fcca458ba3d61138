-- On-time and late clean rows per store and sale day under the per-batch seven-day watermark.
, clean AS (
  SELECT * FROM classified WHERE reason IS NULL OR reason NOT IN ('null_key', 'null_quantity', 'bad_quantity', 'bad_date')
),
pb AS (SELECT batch_id, max(sale_day) AS m FROM clean GROUP BY 1),
wm AS (
  SELECT batch_id, max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 7 DAY AS w
  FROM pb
),
fl AS (SELECT c.*, coalesce(c.sale_day < wm.w, false) AS late FROM clean c JOIN wm USING (batch_id))
SELECT store_id, sale_day AS sale_date, CAST(count(*) FILTER (WHERE NOT late) AS BIGINT) AS on_time_lines,
  CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_lines,
  CAST(coalesce(sum(clean_quantity) FILTER (WHERE NOT late), 0) AS BIGINT) AS on_time_units
FROM fl GROUP BY 1, 2

-- standalone
-- Each distinct product version with its validity range.
WITH v AS (SELECT DISTINCT ON (product_id, updated_at) * FROM product_master)
SELECT product_id, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
  lead(updated_at) OVER w IS NULL AS is_current, product_code, product_name, category, subcategory, brand,
  unit_cost, unit_price, coalesce(is_active, true) AS is_active
FROM v
WINDOW w AS (PARTITION BY product_id ORDER BY updated_at)

-- standalone
-- Every version after a product's first with the previous price and cost.
WITH v AS (SELECT DISTINCT ON (product_id, updated_at) * FROM product_master),
c AS (
  SELECT product_id, updated_at, lag(unit_price) OVER w AS old_price, unit_price AS new_price,
    lag(unit_cost) OVER w AS old_cost, unit_cost AS new_cost, row_number() OVER w AS n
  FROM v WINDOW w AS (PARTITION BY product_id ORDER BY updated_at)
)
SELECT product_id, updated_at, old_price, new_price, old_cost, new_cost,
  CASE WHEN (old_price) <> 0 THEN CAST(CAST(sign(new_price - old_price) * sign(old_price) * ((2 * abs(CAST((new_price - old_price) * 100 AS HUGEINT)) * 10000 + abs(CAST((old_price) * 100 AS HUGEINT))) // (2 * abs(CAST((old_price) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS price_change_pct
FROM c WHERE n > 1

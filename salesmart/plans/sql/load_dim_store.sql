-- standalone
-- Store master rows with an unstated is_active defaulted to true.
SELECT store_id, store_code, store_name, city, province, region, store_type, opened_date,
  coalesce(is_active, true) AS is_active
FROM store_master

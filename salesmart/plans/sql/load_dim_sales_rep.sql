-- standalone
-- Rep master rows with an unstated is_active defaulted to true.
SELECT rep_id, rep_code, rep_name, store_id, hire_date, monthly_quota, coalesce(is_active, true) AS is_active
FROM rep_master

-- Stores whose type is outside the allowed four, compared exactly.
SELECT store_id, store_type FROM dim_store
WHERE store_type IS NOT NULL AND store_type NOT IN ('Flagship', 'Standard', 'Outlet', 'Online')

-- Each product's latest version with an unstated is_active defaulted to true.
SELECT * FROM dim_product

-- The calendar for 2023 and 2024.
SELECT * FROM dim_date

"""salesmart: a retail sales warehouse built on Spark DataFrames.

Raw point-of-sale line items are cleaned, validated against master data and
loaded into a star schema (calendar, store, sales rep and product dimensions
around a line-item fact table) with exact decimal money measures. Reports,
data-quality checks, sketches, learned scores and streaming loads all run as
Spark plans over those tables.
"""

from salesmart.plans.star import Star, star_from_raw, star_from_warehouse

__all__ = ["Star", "star_from_raw", "star_from_warehouse"]

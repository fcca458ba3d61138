"""Schemas and fixed business values of the sales warehouse."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

# Raw point-of-sale export, one row per exported line item.
RAW_SALES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("sale_date", T.StringType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("rep_id", T.LongType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("discount_pct", T.DoubleType()),
        T.StructField("ref_number", T.StringType()),
    ]
)

# Columns that identify one exported line; batch_id and exported_at are not part of it.
LINE_COLUMNS = ["sale_date", "store_id", "product_id", "rep_id", "quantity", "discount_pct", "ref_number"]

STORE_MASTER_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("store_code", T.StringType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("store_type", T.StringType()),
        T.StructField("opened_date", T.DateType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

REP_MASTER_SCHEMA = T.StructType(
    [
        T.StructField("rep_id", T.LongType()),
        T.StructField("rep_code", T.StringType()),
        T.StructField("rep_name", T.StringType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("hire_date", T.DateType()),
        T.StructField("monthly_quota", T.DecimalType(12, 2)),
        T.StructField("is_active", T.BooleanType()),
    ]
)

PRODUCT_MASTER_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("unit_cost", T.DecimalType(10, 2)),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("is_active", T.BooleanType()),
    ]
)

PRODUCT_TARGETS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("target_year", T.ShortType()),
        T.StructField("target_revenue", T.DecimalType(14, 2)),
        T.StructField("set_at", T.TimestampNTZType()),
    ]
)

HOLIDAY_SCHEMA = T.StructType(
    [
        T.StructField("holiday_date", T.DateType()),
        T.StructField("holiday_name", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

INPUT_SCHEMAS = {
    "raw_sale_rows": RAW_SALES_SCHEMA,
    "store_master": STORE_MASTER_SCHEMA,
    "rep_master": REP_MASTER_SCHEMA,
    "product_master": PRODUCT_MASTER_SCHEMA,
    "product_targets": PRODUCT_TARGETS_SCHEMA,
    "holiday_dates": HOLIDAY_SCHEMA,
}

DIM_DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_id", T.IntegerType(), False),
        T.StructField("full_date", T.DateType(), False),
        T.StructField("day_of_week", T.ByteType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("week_number", T.ByteType()),
        T.StructField("month_number", T.ByteType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("quarter", T.ByteType()),
        T.StructField("fiscal_year", T.ShortType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("is_holiday", T.BooleanType()),
    ]
)

DIM_STORE_SCHEMA = STORE_MASTER_SCHEMA
DIM_SALES_REP_SCHEMA = REP_MASTER_SCHEMA
DIM_PRODUCT_SCHEMA = T.StructType([f for f in PRODUCT_MASTER_SCHEMA.fields if f.name != "updated_at"])

FACT_SALES_SCHEMA = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("date_id", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("rep_id", T.LongType()),
        T.StructField("transaction_ref", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("unit_cost", T.DecimalType(10, 2)),
        T.StructField("discount_pct", T.DecimalType(5, 2)),
        T.StructField("gross_revenue", T.DecimalType(14, 2)),
        T.StructField("net_revenue", T.DecimalType(14, 2)),
        T.StructField("gross_profit", T.DecimalType(14, 2)),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
FACT_COLUMNS = FACT_SALES_SCHEMA.fieldNames()

REJECT_SCHEMA = T.StructType(RAW_SALES_SCHEMA.fields + [T.StructField("reason", T.StringType())])

# What one load added to each store's months, and the transactions it was the first to bring.
STORE_MONTH_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("sale_month", T.IntegerType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("lines", T.LongType()),
        T.StructField("transactions", T.LongType()),
        T.StructField("units_sold", T.LongType()),
        T.StructField("net_revenue", T.DecimalType(24, 2)),
        T.StructField("gross_profit", T.DecimalType(24, 2)),
    ]
)
STORE_MONTH_REFS_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("transaction_ref", T.StringType()),
        T.StructField("sale_month", T.IntegerType()),
    ]
)

STAR_SCHEMAS = {
    "dim_date": DIM_DATE_SCHEMA,
    "dim_store": DIM_STORE_SCHEMA,
    "dim_sales_rep": DIM_SALES_REP_SCHEMA,
    "dim_product": DIM_PRODUCT_SCHEMA,
    "fact_sales": FACT_SALES_SCHEMA,
}

# Calendar span of the warehouse: every sale day from the first to the last day of the two years.
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2024, 12, 31)

# Allowed store types.
STORE_TYPES = ["Flagship", "Standard", "Outlet", "Online"]

# Discount is a percentage clamped to this range.
DISCOUNT_MIN = Decimal("0")
DISCOUNT_MAX = Decimal("50")

# Labels of subtotal rows in the category rollup.
ALL_CATEGORIES = "[ ALL CATEGORIES ]"
ALL_SUBCATEGORIES = "[ ALL SUBCATEGORIES ]"

# Quota status labels, best first, and the share of quota each needs.
QUOTA_EXCEEDED = "🏆 Exceeded"
QUOTA_MET = "✅ Met Quota"
QUOTA_NEAR = "⚠️  Near Quota"
QUOTA_BELOW = "🔴 Below Quota"
QUOTA_EXCEEDED_SHARE = Decimal("1.1")
QUOTA_NEAR_SHARE = Decimal("0.9")

# Reasons a raw row cannot become a fact, in the order the rules are applied.
REJECT_REASONS = [
    "null_key",
    "null_quantity",
    "bad_quantity",
    "bad_date",
    "unknown_product",
    "missing_rep",
    "unknown_store",
    "unknown_rep",
    "unknown_date",
]
# The first four reasons are decided by the row alone; a row passing them is a clean row.
CLEANING_REASONS = REJECT_REASONS[:4]

# Longest text each dimension column may hold, in characters.
TEXT_LIMITS = {
    "dim_store": {"store_code": 20, "store_name": 100, "city": 80, "province": 80, "region": 50},
    "dim_sales_rep": {"rep_code": 20, "rep_name": 100},
    "dim_product": {
        "product_code": 20,
        "product_name": 150,
        "category": 80,
        "subcategory": 80,
        "brand": 80,
    },
}

# Columns each dimension requires to be filled.
REQUIRED_COLUMNS = {
    "dim_store": ["store_code", "store_name", "city", "province", "region", "store_type"],
    "dim_sales_rep": ["rep_code", "rep_name", "store_id", "monthly_quota"],
    "dim_product": ["product_code", "product_name", "category", "unit_cost", "unit_price"],
}

# Business code column of each dimension.
BUSINESS_CODES = {"dim_store": "store_code", "dim_sales_rep": "rep_code", "dim_product": "product_code"}

DIMENSION_KEYS = {"dim_store": "store_id", "dim_sales_rep": "rep_id", "dim_product": "product_id", "dim_date": "date_id"}

# Summed money measures keep two decimals and room for very large totals.
MONEY_SUM = T.DecimalType(24, 2)
PERCENT = T.DecimalType(12, 2)
PERCENT_1DP = T.DecimalType(12, 1)

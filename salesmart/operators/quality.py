"""Data-quality checks of the star: required values, unique codes, orphans, domains, text limits.

Parquet tables enforce no constraints, so each schema rule is a query that
returns the offending rows. Each check scans its table once: the rules of one
table are evaluated side by side and the failures exploded into rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import model


def _explode_failures(df: DataFrame, key: str, failures: list, fields: list[str]) -> DataFrame:
    exploded = df.select(F.col(key).cast("bigint").alias("key_value"), F.explode(F.array(*failures)).alias("f"))
    return exploded.filter(F.col("f").isNotNull()).select("key_value", *[F.col(f"f.{c}").alias(c) for c in fields])


def check_not_null(df: DataFrame, table: str, key: str, columns: list[str]) -> DataFrame:
    """One row per row and required column holding null: (table_name, key_value, column_name)."""
    failures = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"))) for c in columns]
    return _explode_failures(df, key, failures, ["column_name"]).select(
        F.lit(table).alias("table_name"), "key_value", "column_name"
    )


def check_required_columns(dims: dict[str, DataFrame]) -> DataFrame:
    """Nulls in the columns each loaded dimension requires."""
    parts = [
        check_not_null(dims[t], t, model.DIMENSION_KEYS[t], cols) for t, cols in model.REQUIRED_COLUMNS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Values of ``column`` held by two or more rows, compared exactly."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("key_value"),
            "occurrences",
        )
    )


def check_unique_keys(dims: dict[str, DataFrame]) -> DataFrame:
    """Business codes held by more than one row of a dimension (current product versions only)."""
    parts = [check_unique(dims[t], t, c) for t, c in model.BUSINESS_CODES.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_domain(df: DataFrame, column: str, allowed: list[str], key: str) -> DataFrame:
    """Rows whose non-null ``column`` is not exactly one of ``allowed``."""
    c = F.col(column)
    return df.filter(c.isNotNull() & ~c.isin(*allowed)).select(key, column)


def check_store_type_domain(dim_store: DataFrame) -> DataFrame:
    """Stores whose type is outside Flagship, Standard, Outlet and Online (exact comparison)."""
    return check_domain(dim_store, "store_type", model.STORE_TYPES, "store_id")


def check_bounds(df: DataFrame, table: str, key: str, limits: dict[str, int]) -> DataFrame:
    """Text longer than its limit, counted in characters: (table_name, key_value, column_name, length)."""
    failures = [
        F.when(
            F.length(c) > n, F.struct(F.lit(c).alias("column_name"), F.length(c).cast("int").alias("length"))
        )
        for c, n in limits.items()
    ]
    return _explode_failures(df, key, failures, ["column_name", "length"]).select(
        F.lit(table).alias("table_name"), "key_value", "column_name", "length"
    )


def check_value_bounds(dims: dict[str, DataFrame]) -> DataFrame:
    """Dimension text longer than the schema allows."""
    parts = [check_bounds(dims[t], t, model.DIMENSION_KEYS[t], lim) for t, lim in model.TEXT_LIMITS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_foreign_keys(
    dims: dict[str, DataFrame], clean_rows: DataFrame, product_master: DataFrame
) -> DataFrame:
    """Orphan references, one row per relationship and orphan value with the referring row count.

    rep_home_store is counted over reps; the other relationships over clean
    sale rows (repeats counted). Null references are not orphans.
    """
    reps = dims["dim_sales_rep"].select("store_id").filter(F.col("store_id").isNotNull())
    home = (
        reps.join(dims["dim_store"].select("store_id"), "store_id", "left_anti")
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("rep_home_store").alias("relationship"), F.col("store_id").alias("key_value"), "rows")
    )

    def marks(keys: DataFrame, key: str, flag: str) -> DataFrame:
        return keys.select(F.col(keys.columns[0]).alias(key), F.lit(True).alias(flag))

    rows = (
        clean_rows.select("product_id", "store_id", "rep_id", "date_id")
        .join(marks(product_master.select("product_id").distinct(), "product_id", "_p"), "product_id", "left")
        .join(marks(dims["dim_store"].select("store_id"), "store_id", "_s"), "store_id", "left")
        .join(marks(dims["dim_sales_rep"].select("rep_id"), "rep_id", "_r"), "rep_id", "left")
        .join(marks(dims["dim_date"].select("date_id"), "date_id", "_d"), "date_id", "left")
    )

    def orphan(name: str, key: str, flag: str):
        rel = F.struct(F.lit(name).alias("relationship"), F.col(key).cast("bigint").alias("key_value"))
        return F.when(F.col(key).isNotNull() & F.col(flag).isNull(), rel)

    failures = F.array(
        orphan("sale_product", "product_id", "_p"),
        orphan("sale_store", "store_id", "_s"),
        orphan("sale_rep", "rep_id", "_r"),
        orphan("sale_date", "date_id", "_d"),
    )
    sales = (
        rows.select(F.explode(failures).alias("f"))
        .filter(F.col("f").isNotNull())
        .groupBy(F.col("f.relationship").alias("relationship"), F.col("f.key_value").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return home.unionByName(sales)


def validation_summary(checks: dict[str, DataFrame]) -> DataFrame:
    """One row per check: violations (rows, or summed ``rows`` for foreign keys) and passed."""
    parts = []
    for name, df in checks.items():
        n = F.coalesce(F.sum("rows"), F.lit(0)) if "rows" in df.columns else F.count(F.lit(1))
        parts.append(df.agg(n.cast("bigint").alias("violations")).select(F.lit(name).alias("check_name"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0)


class ValidationError(RuntimeError):
    """Raised in strict mode when a check finds violations."""

"""Cleaning and classification of raw sale rows.

Every raw row gets the first rule it breaks, in the fixed order of
``model.REJECT_REASONS``. The first four rules look at the row alone and decide
whether it is a clean row; the other five compare it with master data and the
calendar and decide whether a clean row can be loaded as a fact. All of it is
one narrow pass over the raw rows plus joins to key sets. These are broadcast,
so that the raw rows, far more than all master data, stay where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart import model
from salesmart.functions.calendar import date_key, parse_sale_date


def _blank(text: Column) -> Column:
    return text.isNull() | (F.trim(text) == "")


def sold_in_month(raw: DataFrame, year: int, month: int) -> DataFrame:
    """The raw rows whose sale day, if it is valid, lies in one month.

    Told by how the text begins, so that rows of other months are neither
    parsed nor joined.
    """
    return raw.filter(F.trim("sale_date").startswith(f"{year:04d}-{month:02d}-"))


def cleaning_reason(sale_day: Column) -> Column:
    """First row-level rule a raw row breaks, or null for a clean row; ``sale_day`` is the parsed day."""
    q = F.col("quantity")
    return (
        F.when(_blank(F.col("sale_date")) | F.col("store_id").isNull() | F.col("product_id").isNull(), "null_key")
        .when(q.isNull() | F.isnan(q), "null_quantity")
        .when(~(q > 0), "bad_quantity")
        .when(sale_day.isNull(), "bad_date")
    )


def clean_discount(discount: Column) -> Column:
    """Discount clamped to [0, 50] percent; null or NaN stays null."""
    whole = discount.try_cast("tinyint")  # a fraction becomes a decimal by way of its text, which is slow
    return (
        F.when(F.isnan(discount), F.lit(None).cast("decimal(5,2)"))
        .when(discount < float(model.DISCOUNT_MIN), F.lit(model.DISCOUNT_MIN).cast("decimal(5,2)"))
        .when(discount > float(model.DISCOUNT_MAX), F.lit(model.DISCOUNT_MAX).cast("decimal(5,2)"))
        .when(discount == whole, whole.cast("decimal(5,2)"))
        .otherwise(discount.cast("decimal(5,2)"))
    )


def with_clean_columns(raw: DataFrame) -> DataFrame:
    """Adds the cleaning reason and the typed values a clean row carries.

    Added columns: ``reason`` (null when clean), ``sale_day`` (date), ``date_id``,
    ``clean_quantity`` (truncated toward zero) and ``clean_discount``.
    """
    # The day is parsed once into a column; later expressions refer to it, so
    # the optimizer keeps a single evaluation per row instead of inlining it.
    parsed = raw.withColumn("sale_day", parse_sale_date(F.col("sale_date")))
    day = F.col("sale_day")
    return parsed.withColumns(
        {
            "reason": cleaning_reason(day),
            "date_id": date_key(day),
            "clean_quantity": F.col("quantity").try_cast("int"),
            "clean_discount": clean_discount(F.col("discount_pct")),
        }
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """Clean, typed sale rows with their date key; repeated rows stay repeated.

    A row is dropped when its date text is missing or invalid, a store or product
    id is null, or quantity is null, NaN or not above 0. Quantity is truncated,
    the discount clamped; ids are not checked against master data.
    """
    return (
        with_clean_columns(raw)
        .filter(F.col("reason").isNull())
        .select(
            "batch_id",
            F.col("sale_day").alias("sale_date"),
            "store_id",
            "product_id",
            "rep_id",
            F.col("clean_quantity").alias("quantity"),
            F.col("clean_discount").alias("discount_pct"),
            "ref_number",
            "date_id",
        )
    )


def _flag_present(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    marked = keys.select(F.col(keys.columns[0]).alias(key), F.lit(True).alias(flag))
    return df.join(F.broadcast(marked), key, "left")


def classify_raw_rows(
    raw: DataFrame,
    current_products: DataFrame,
    store_ids: DataFrame,
    rep_ids: DataFrame,
    date_ids: DataFrame,
) -> DataFrame:
    """Raw rows with the first rule each breaks (``reason``, null for a loadable row).

    ``current_products`` holds product_id, unit_price and unit_cost of each
    product's current version; the price columns are carried along so that
    loadable rows can be priced without a second join. ``store_ids``,
    ``rep_ids`` and ``date_ids`` hold the known keys, each once, in their first column.
    """
    prices = current_products.select(
        "product_id",
        F.col("unit_price").alias("cur_price"),
        F.col("unit_cost").alias("cur_cost"),
        F.lit(True).alias("_known_product"),
    )
    rows = _cleaned(raw).join(F.broadcast(prices), "product_id", "left")
    rows = _flag_present(rows, store_ids, "store_id", "_known_store")
    rows = _flag_present(rows, rep_ids, "rep_id", "_known_rep")
    return _with_first_reason(_flag_present(rows, date_ids, "date_id", "_known_date"))


def classify_when_exported(
    raw: DataFrame, versions: DataFrame, stores: DataFrame, reps: DataFrame, date_ids: DataFrame
) -> DataFrame:
    """Like ``classify_raw_rows``, with only the master data known when each row was exported.

    ``versions`` is the dated product history: the version valid at
    ``exported_at`` gives the price, and a product without one is unknown. A
    store or rep is known from its ``opened_date`` or ``hire_date`` on, or
    always when that is null. The history only grows, so it is joined by a
    shuffle instead of being sent out whole with every step of a load.
    """
    in_force = versions.select(
        F.col("product_id").alias("_version_of"),
        "valid_from",
        "valid_to",
        F.col("unit_price").alias("cur_price"),
        F.col("unit_cost").alias("cur_cost"),
        F.lit(True).alias("_known_product"),
    )
    # The ranges of a product don't overlap, so a row meets at most one version.
    exported = F.col("exported_at")
    valid = (exported >= F.col("valid_from")) & (F.col("valid_to").isNull() | (exported < F.col("valid_to")))
    priced = raw.join(in_force.hint("shuffle_hash"), (F.col("product_id") == F.col("_version_of")) & valid, "left")
    rows = _cleaned(priced)  # after the shuffle, so that only the raw columns move
    rows = _flag_since(rows, stores, "store_id", "opened_date", "_known_store")
    rows = _flag_since(rows, reps, "rep_id", "hire_date", "_known_rep")
    rows = _flag_present(rows, date_ids, "date_id", "_known_date")
    return _with_first_reason(rows.drop("_version_of", "valid_from", "valid_to"))


def _cleaned(raw: DataFrame) -> DataFrame:
    return with_clean_columns(raw).withColumnRenamed("reason", "clean_reason")


def _flag_since(df: DataFrame, master: DataFrame, key: str, since: str, flag: str) -> DataFrame:
    known = master.groupBy(key).agg(F.min(F.coalesce(since, F.lit("0001-01-01").cast("date"))).alias("_since"))
    marked = df.join(F.broadcast(known), key, "left")
    return marked.withColumn(flag, F.when(F.col("_since") <= F.to_date("exported_at"), True)).drop("_since")


def _with_first_reason(rows: DataFrame) -> DataFrame:
    reason = F.coalesce(
        F.col("clean_reason"),
        F.when(F.col("_known_product").isNull(), "unknown_product")
        .when(F.col("rep_id").isNull(), "missing_rep")
        .when(F.col("_known_store").isNull(), "unknown_store")
        .when(F.col("_known_rep").isNull(), "unknown_rep")
        .when(F.col("_known_date").isNull(), "unknown_date"),
    )
    return rows.withColumn("reason", reason).drop("_known_product", "_known_store", "_known_rep", "_known_date")


def rejects(classified: DataFrame) -> DataFrame:
    """Raw rows that cannot become facts, unchanged, with the first rule they break."""
    return classified.filter(F.col("reason").isNotNull()).select(*model.RAW_SALES_SCHEMA.fieldNames(), "reason")


def audit_counts(classified: DataFrame) -> DataFrame:
    """One row: raw, per-reason, clean and fact row counts of a classified load."""
    r = F.col("reason")
    counts = {name: F.count_if(r == name) for name in model.REJECT_REASONS}
    return classified.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        *[c.alias(n) for n, c in counts.items()],
        F.count_if(r.isNull() | ~r.isin(*model.CLEANING_REASONS)).alias("clean_rows"),
        F.count_if(r.isNull()).alias("fact_rows"),
    ).select(
        "raw_rows",
        *model.CLEANING_REASONS,
        "clean_rows",
        *model.REJECT_REASONS[4:],
        "fact_rows",
    )


def rejects_by_batch(classified: DataFrame) -> DataFrame:
    """Rejected rows per export batch and reason, with the batch's raw rows and the rejected share."""
    from salesmart.functions.money import safe_percent

    per_reason = classified.groupBy("batch_id", "reason").agg(F.count(F.lit(1)).alias("rows"))
    totals = per_reason.groupBy("batch_id").agg(F.sum("rows").alias("batch_rows"))
    return (
        per_reason.filter(F.col("reason").isNotNull())
        .join(totals, "batch_id")
        .select(
            "batch_id",
            "reason",
            F.col("rows").alias("rejected_rows"),
            F.col("batch_rows").cast("bigint").alias("batch_rows"),
            safe_percent(F.col("rows"), F.col("batch_rows")).alias("reject_share_pct"),
        )
    )

"""Reading the raw export and master data with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import model
from salesmart.session import shared_dir
from salesmart.sources.warehouse import hadoop_path


def input_path(spark: SparkSession, folder: str, name: str) -> str:
    """``<name>.parquet`` in the folder, or ``<name>.csv`` where only that exists."""
    base = f"{folder.rstrip('/')}/{name}"
    parquet, fs = hadoop_path(spark, f"{base}.parquet")
    csv, _ = hadoop_path(spark, f"{base}.csv")
    return f"{base}.csv" if not fs.exists(parquet) and fs.exists(csv) else f"{base}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads one input table of ``folder`` with its declared schema; only the raw export may be CSV."""
    path = input_path(spark, folder, name)
    if name == "raw_sale_rows" and path.endswith(".csv"):
        return read_raw_sales_csv(spark, path)
    return spark.read.schema(model.INPUT_SCHEMAS[name]).parquet(path)


def read_raw_sales(spark: SparkSession, path: str) -> DataFrame:
    """Reads the raw point-of-sale export (Parquet) with its declared nine-column schema."""
    return spark.read.schema(model.RAW_SALES_SCHEMA).parquet(path)


#: What a column missing from an export file holds on each of the file's rows.
RAW_SALES_DEFAULTS = {"quantity": 1.0, "discount_pct": 0.0}


def read_raw_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads raw point-of-sale CSV files, each with a header row, with the declared columns and types.

    Columns go by the header of their own file, in any order; case and outer
    spaces of the names don't matter, and unknown columns are ignored. The
    header is the row that names batch_id; a file without one is an error. A column that a
    file lacks takes its default (``RAW_SALES_DEFAULTS``, else null); a null in
    a column that is present stays null. Unquoted empty fields and ``\\N`` are
    null, ``""`` is empty text, and "NaN" in a numeric column is NaN. A value
    that doesn't fit its column's type is an error.
    """
    shared_dir(spark)
    names = model.RAW_SALES_SCHEMA.fieldNames()
    notation = {"nullValue": "\\N", "emptyValue": "", "escape": '"'}
    # Few lines: the headers, and sales of which a text cell says batch_id too.
    named = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"))
    named = named.filter(F.lower("value").contains("batch_id")).checkpoint(eager=True)
    # No header has more cells than it has commas and one; unknown columns may stand before known ones.
    widest = named.select(F.max(F.size(F.split("value", ",")))).first()[0]
    cells = [f"cell{i}" for i in range(max(len(names), widest or 0))]
    columns = ", ".join(f"{c} string" for c in cells)

    def plain(cell: Column) -> Column:
        return F.lower(F.regexp_replace(F.coalesce(cell, F.lit("")), r"^[\s\uFEFF]+|[\s\uFEFF]+$", ""))

    parsed = named.select("file", F.from_csv("value", columns, notation).alias("row"))
    headers = parsed.select("file", F.array(*[plain(F.col(f"row.{c}")) for c in cells]).alias("header"))
    known = F.size(F.array_intersect("header", F.array(*map(F.lit, names))))
    # No sale names as many columns as the header.
    headers = headers.filter(F.array_contains("header", "batch_id")).groupBy("file").agg(F.max_by("header", known).alias("header"))
    places = headers.select("file", *[F.array_position("header", n).cast("int").alias(f"{n}_at") for n in names])
    lines = spark.read.schema(columns).options(**notation).csv(path).select(F.array(*cells).alias("cells"), F.col("_metadata.file_path").alias("file"))
    # One row per file: no longer than the list of files that Spark keeps for the scan.
    rows = lines.join(F.broadcast(places), "file", "left")
    missing = F.raise_error(F.concat(F.lit("no header row with batch_id in "), F.col("file"))).cast("boolean")
    # batch_id is a number in every other line; the first look spares those the pattern.
    batch = F.get("cells", F.col("batch_id_at") - 1)
    is_header = F.coalesce(F.lower(batch).contains("batch_id"), F.lit(False)) & (plain(batch) == "batch_id")
    rows = rows.filter(F.when(F.col("batch_id_at").isNull(), missing).otherwise(~is_header))

    def column(field: T.StructField) -> Column:
        at = F.col(f"{field.name}_at")
        default = F.lit(RAW_SALES_DEFAULTS.get(field.name)).cast(field.dataType)
        return F.when(at > 0, F.get("cells", at - 1).cast(field.dataType)).otherwise(default).alias(field.name)

    return rows.select(*[column(f) for f in model.RAW_SALES_SCHEMA.fields])


#: What a column missing from a file of master data holds on each of the file's rows.
MASTER_DEFAULTS = {"monthly_quota": 0, "is_active": True}


def read_master_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads master data from CSV files that share one header row, with the columns and types of ``schema``.

    Columns go by name, whatever their order, case and outer spaces; unknown
    ones are ignored. A missing column takes its default (``MASTER_DEFAULTS``,
    else null); a null in a column that is present stays null. Empty fields
    and texts are told apart as in ``read_raw_sales_csv``.
    """
    notation = {"nullValue": "\\N", "emptyValue": "", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    rows = spark.read.options(header="true", **notation).csv(path)
    found = {c.strip("\ufeff \t").lower(): c for c in rows.columns}

    def column(field: T.StructField) -> Column:
        value = F.col(f"`{found[field.name]}`") if field.name in found else F.lit(MASTER_DEFAULTS.get(field.name))
        return value.cast(field.dataType).alias(field.name)

    return rows.select(*[column(f) for f in schema.fields])


@dataclass(frozen=True)
class SalesInputs:
    """The raw export plus master data a load works from."""

    raw: DataFrame
    store_master: DataFrame
    rep_master: DataFrame
    product_master: DataFrame
    holiday_dates: DataFrame
    product_targets: DataFrame | None = None


def read_inputs(spark: SparkSession, folder: str) -> SalesInputs:
    """Reads the six input tables of one folder."""
    return SalesInputs(
        raw=read_input(spark, folder, "raw_sale_rows"),
        store_master=read_input(spark, folder, "store_master"),
        rep_master=read_input(spark, folder, "rep_master"),
        product_master=read_input(spark, folder, "product_master"),
        holiday_dates=read_input(spark, folder, "holiday_dates"),
        product_targets=read_input(spark, folder, "product_targets"),
    )

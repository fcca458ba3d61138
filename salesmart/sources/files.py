"""File sinks: the landing table of the raw export and the CSV summary for BI tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart import model
from salesmart.sources.inputs import read_raw_sales

# Nulls are written as \N so that an empty text value and a missing one stay apart.
_CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def land_raw_sales(raw: DataFrame, path: str) -> None:
    """Writes the raw export unchanged as a typed Parquet landing table (appended)."""
    raw.select(*model.RAW_SALES_SCHEMA.fieldNames()).write.mode("append").parquet(path)


def read_landed_raw_sales(spark: SparkSession, path: str) -> DataFrame:
    return read_raw_sales(spark, path)


def write_csv(df: DataFrame, path: str) -> None:
    """Writes a small result as a CSV folder of one file with one header row; text is written exactly as held."""
    df.repartition(1).write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Reads a CSV folder written by ``write_csv`` back with the types of ``like``."""
    return spark.read.schema(like.schema).options(**_CSV_OPTIONS).option("mode", "FAILFAST").csv(path)

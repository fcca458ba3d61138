"""Relational database sink and source over JDBC.

The star can be copied to a database table by table with Spark's batched
JDBC writer and read back with partitioned reads. Nothing here starts a
database: the caller passes the URL and connection properties of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10000) -> None:
    """Appends ``df`` to ``table`` with batched inserts, one connection per partition."""
    df.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=properties)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Reads ``table``; with a numeric partition column and bounds, in parallel ranges."""
    if partition_column is not None and bounds is not None:
        return spark.read.jdbc(
            url, table, column=partition_column, lowerBound=bounds[0], upperBound=bounds[1],
            numPartitions=partitions, properties=properties,
        )
    return spark.read.jdbc(url, table, properties=properties)


def same_rows(written: DataFrame, read_back: DataFrame) -> bool:
    """True when both hold the same rows as multisets (exact values, nulls kept)."""
    cols = written.columns
    a = written.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    b = read_back.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def roundtrip_star(
    spark: SparkSession, tables: dict[str, DataFrame], url: str, properties: dict[str, str]
) -> DataFrame:
    """Writes each table to the database, reads it back and reports counts and equality."""
    rows = []
    for name, df in tables.items():
        write_jdbc(df, url, name, properties)
        back = read_jdbc(spark, url, name, properties)
        rows.append((name, df.count(), back.count(), same_rows(df, back)))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_read bigint, equal boolean")

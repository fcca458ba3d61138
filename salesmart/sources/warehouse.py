"""Warehouse tables stored as Parquet folders under one root, never deleting a file.

Layout under ``<root>``:

* ``dim_date``, ``fact_sales`` and ``rejects`` grow: each load writes a folder
  of its own (``load=<id>``), which readers see once Spark has marked it
  complete. A load can replace one sale month of the earlier loads
  (``load=<id>-replaces-202411``) or all of them (``load=<id>-replaces-all``);
  readers then skip the replaced rows.
* ``dim_store``, ``dim_sales_rep``, ``dim_product`` and other replaceable
  tables - one immutable snapshot folder per load (``snapshot=<id>``); readers
  take the newest complete one.

Facts are partitioned by ``sale_month`` (yyyymm), so that date-bounded reports
prune whole months. Inside a file they keep the order in which they arrive.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import model

SNAPSHOT = "snapshot"
LOAD = "load"
EVERYTHING = "all"
GROWING = {
    "dim_date": model.DIM_DATE_SCHEMA,
    "fact_sales": model.FACT_SALES_SCHEMA,
    "rejects": model.REJECT_SCHEMA,
    "store_month_changes": model.STORE_MONTH_CHANGES_SCHEMA,
    "store_month_refs": model.STORE_MONTH_REFS_SCHEMA,
}
#: Growing tables whose files are parted by sale month.
BY_MONTH = {"fact_sales", "store_month_refs"}


def table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def new_snapshot_id() -> str:
    """Sortable id of a new snapshot: load time in nanoseconds plus a random suffix."""
    return f"{time.time_ns():020d}{uuid.uuid4().hex[:6]}"


def hadoop_path(spark: SparkSession, path: str):
    """The path and its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def try_read(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there."""
    folder, fs = hadoop_path(spark, path)
    if not fs.exists(folder):
        return None
    return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)


def write_snapshot(df: DataFrame, root: str, name: str) -> str:
    """Writes ``df`` as a new snapshot of a replaceable table; returns the snapshot id."""
    sid = new_snapshot_id()
    df.write.mode("errorifexists").parquet(f"{table_dir(root, name)}/{SNAPSHOT}={sid}")
    return sid


def latest_snapshot(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest complete snapshot of a table, found by listing (no Spark job)."""
    pattern, fs = hadoop_path(spark, f"{table_dir(root, name)}/{SNAPSHOT}=*/_SUCCESS")
    found = fs.globStatus(pattern)
    if not found:
        return None
    return max(st.getPath().getParent().toString() for st in found)


def read_snapshot(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The newest snapshot of a replaceable table, or None before its first load."""
    folder = latest_snapshot(spark, root, name)
    if folder is None:
        return None
    df = spark.read.schema(schema).parquet(folder) if schema is not None else spark.read.parquet(folder)
    return df.select(*schema.fieldNames()) if schema is not None else df


def complete_loads(spark: SparkSession, root: str, name: str) -> list[str]:
    """Folders of a growing table's complete loads since it was last replaced as a whole, oldest first."""
    pattern, fs = hadoop_path(spark, f"{table_dir(root, name)}/{LOAD}=*/_SUCCESS")
    folders = sorted(st.getPath().getParent().toString() for st in fs.globStatus(pattern) or [])
    resets = [k for k, f in enumerate(folders) if f.endswith(f"-replaces-{EVERYTHING}")]
    return folders[resets[-1] :] if resets else folders


def load_and_month(folder: str) -> tuple[str, int | None]:
    """The id of a load and the sale month (yyyymm) that it replaces, if any."""
    load, _, month = folder.rsplit(f"{LOAD}=", 1)[1].partition("-replaces-")
    return load, int(month) if month.isdigit() else None


def read_loads(spark: SparkSession, root: str, name: str, folders: list[str] | None = None) -> DataFrame:
    """A growing table: the rows of its complete loads (or of ``folders``) that no later load replaced.

    Facts also carry their partition column ``sale_month``. The loads are found
    by listing their folders, without a Spark job.
    """
    schema = GROWING[name]
    if name == "fact_sales":
        schema = T.StructType([*schema.fields, T.StructField("sale_month", T.IntegerType())])
    folders = complete_loads(spark, root, name) if folders is None else folders
    if not folders:
        return spark.createDataFrame([], schema)
    full = T.StructType([*schema.fields, T.StructField(LOAD, T.StringType())])
    rows = spark.read.schema(full).option("basePath", table_dir(root, name)).parquet(*folders)
    for load, month in map(load_and_month, folders):
        if month is not None:
            rows = rows.filter((F.col("sale_month") != month) | (F.col(LOAD) >= load))
    return rows.select(*schema.fieldNames())


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A star table with its declared columns; a table never written reads as empty."""
    schema = model.STAR_SCHEMAS[name]
    if name in GROWING:
        return read_loads(spark, root, name).select(*schema.fieldNames())
    df = read_snapshot(spark, root, name, schema)
    return df if df is not None else spark.createDataFrame([], schema)


def append_rows(df: DataFrame, root: str, name: str, replaces: int | str | None = None, load: str | None = None) -> None:
    """Adds a load to a growing table; with ``replaces`` it takes the place of a sale month or of ``EVERYTHING``."""
    folder = f"{table_dir(root, name)}/{LOAD}={load or new_snapshot_id()}" + (f"-replaces-{replaces}" if replaces else "")
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    (writer.partitionBy("sale_month") if name in BY_MONTH else writer).parquet(folder)


def reset_star_tables(spark: SparkSession, root: str) -> None:
    """Replaces the five star tables by empty ones with the same columns; earlier files stay, unread."""
    from salesmart.plans.facts import with_sale_month

    for name, schema in model.STAR_SCHEMAS.items():
        empty = spark.createDataFrame([], schema)
        if name in GROWING:
            append_rows(with_sale_month(empty) if name == "fact_sales" else empty, root, name, replaces=EVERYTHING)
        else:
            write_snapshot(empty, root, name)


def load_if_empty(spark: SparkSession, df: DataFrame, root: str, name: str) -> bool:
    """Appends ``df`` only when the target holds no row; True when it wrote.

    A partly filled table is left as it is (``insert_if_absent`` completes one).
    """
    if not read_loads(spark, root, name).isEmpty():
        return False
    append_rows(df, root, name)
    return True


def insert_if_absent(spark: SparkSession, df: DataFrame, root: str, name: str, keys: list[str]) -> int:
    """Appends the rows of ``df`` whose key is not yet in the table; existing rows win.

    Returns the number of rows inserted. The new rows are materialised once
    with a reliable checkpoint so that the count and the write see the same rows.
    """
    existing = read_loads(spark, root, name).select(*keys)
    new = df.dropDuplicates(keys).join(existing, keys, "left_anti").checkpoint(eager=True)
    n = new.count()
    if n:
        append_rows(new, root, name)
    return n


def upsert_snapshot(
    spark: SparkSession, df: DataFrame, root: str, name: str, keys: list[str], version: str | None = None
) -> str:
    """New snapshot holding ``df`` plus the current rows whose key ``df`` lacks.

    Inserts new keys and replaces changed ones; keys absent from ``df`` keep
    their current values. With ``version``, a column of ``df``, a key also keeps
    its current row where that has a later version, so that old data loaded
    again never undoes newer data. Both sides are shuffled by key, so that no
    master data passes through the driver.
    """
    current = read_snapshot(spark, root, name, T.StructType([df.schema[c] for c in df.columns]))
    if current is None:
        return write_snapshot(df, root, name)
    if version is not None:
        held = current.select(*keys, F.col(version).alias("_held"))
        df = df.join(held.hint("shuffle_hash"), keys, "left").filter(F.col("_held").isNull() | (F.col(version) >= F.col("_held"))).drop("_held")
    return write_snapshot(df.unionByName(current.join(df.select(*keys).hint("shuffle_hash"), keys, "left_anti")), root, name)


SALE_IDS = "_sale_ids"
_SALE_IDS_SCHEMA = T.StructType([T.StructField("next_sale_id", T.LongType())])


def next_sale_id(spark: SparkSession, root: str) -> int:
    """One more than the largest sale_id in the fact table (0 for an empty table).

    Each fact append records its high-water mark in a one-row file, so this
    reads a tiny table instead of the sale_id column of every fact.
    """
    marks = try_read(spark, table_dir(root, SALE_IDS), _SALE_IDS_SCHEMA)
    if marks is not None:
        top = marks.agg(F.max("next_sale_id")).first()[0]
        if top is not None:
            return int(top)
    top = read_loads(spark, root, "fact_sales").agg(F.max("sale_id")).first()[0]
    return 0 if top is None else int(top) + 1


def append_facts(
    facts: DataFrame,
    root: str,
    first_sale_id: int = 0,
    observation: tuple | None = None,
    replaces: int | None = None,
) -> None:
    """Appends facts partitioned by sale month.

    A rebalance by month keeps file counts low while AQE splits a busy month
    over several writers. sale_id is assigned after that shuffle, in the
    writing tasks, so a retried task reproduces ids unique to its partition;
    so are the money measures, which needn't move with the rows then. Rows are
    ordered by month only, as the partitioned write needs: a month's file is
    about one row group, so a finer order would let readers skip nothing.
    ``observation`` is an (Observation, metric columns) pair gathered in the
    writing tasks, so each row is counted once even when a stage is retried.
    With ``replaces`` (yyyymm) the facts take the place of that sale month.
    """
    from salesmart.plans.facts import surrogate_keys, with_measures, with_sale_month

    moved = facts.drop("sale_id", "gross_revenue", "net_revenue", "gross_profit")
    rows = with_measures(with_sale_month(moved).hint("rebalance", "sale_month"))
    observed, metrics = observation or (Observation("facts"), [])
    numbered = (
        rows.withColumn("sale_id", surrogate_keys(first_sale_id))
        .observe(observed, F.max("sale_id").alias("top"), *metrics)
        .select(*model.FACT_COLUMNS, "sale_month")
    )
    append_rows(numbered, root, "fact_sales", replaces)
    top = observed.get.get("top")
    if top is not None:
        spark = facts.sparkSession
        spark.createDataFrame([(int(top) + 1,)], _SALE_IDS_SCHEMA).coalesce(1).write.mode("append").parquet(
            table_dir(root, SALE_IDS)
        )


def read_facts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fact_sales")

"""The warehouse loaded from one folder of inputs, loaded once and reused while the inputs are unchanged.

Reports are defined over the loaded facts, so a report job reads the star
that ``run_etl`` wrote instead of repeating the load. Loads live under the
session's shared folder, one per fingerprint of the input files (paths, sizes
and modification times) and of the version of the load. A load counts only once its
audit is written, which is its last step; an interrupted load is never
reused, and any change to an input file or to that version gives a new
fingerprint and a new load.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.plans.star import Star, star_from_warehouse
from salesmart.session import shared_dir
from salesmart.sources.inputs import input_path, read_inputs
from salesmart.sources.warehouse import hadoop_path, read_loads

AUDIT = "_load_audit"


#: Raised whenever a change to the library makes a load write other rows.
LOAD_VERSION = 3


def fingerprint(spark: SparkSession, folder: str) -> str:
    """Digest of the load's version and of every input file's path, size and modification time."""
    digest = hashlib.sha256(str(LOAD_VERSION).encode())
    for name in model.INPUT_SCHEMAS:
        path, fs = hadoop_path(spark, input_path(spark, folder, name))
        files = fs.listFiles(path, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        digest.update("\n".join(sorted(entries)).encode())
    return digest.hexdigest()[:24]


def _completed_load(spark: SparkSession, base: str) -> str | None:
    path, fs = hadoop_path(spark, f"{base}/*/{AUDIT}/_SUCCESS")
    found = fs.globStatus(path)
    if not found:
        return None
    roots = sorted(st.getPath().getParent().getParent().toString() for st in found)
    return roots[0]


def loaded_root(spark: SparkSession, folder: str) -> str:
    """Root of a completed load of ``folder``'s inputs, loading them first if needed."""
    from salesmart.plans.etl import run_etl

    base = f"{shared_dir(spark)}/salesmart/loads/{fingerprint(spark, folder)}"
    root = _completed_load(spark, base)
    if root is not None:
        return root
    root = f"{base}/{uuid.uuid4().hex[:12]}"
    result = run_etl(spark, read_inputs(spark, folder), root)
    spark.createDataFrame([tuple(result.audit.values())], list(result.audit)).coalesce(1).write.parquet(
        f"{root}/{AUDIT}"
    )
    return root


def loaded_star(spark: SparkSession, folder: str) -> Star:
    """The star loaded from ``folder``'s inputs, read from its warehouse."""
    return star_from_warehouse(spark, loaded_root(spark, folder))


def loaded_audit(spark: SparkSession, folder: str):
    """The audit counts recorded by the load of ``folder``'s inputs (one row)."""
    cols = ["raw_rows", *model.CLEANING_REASONS, "clean_rows", *model.REJECT_REASONS[4:], "fact_rows"]
    return spark.read.parquet(f"{loaded_root(spark, folder)}/{AUDIT}").select(*[F.col(c).cast("bigint") for c in cols])


def loaded_rejects(spark: SparkSession, folder: str):
    """The raw rows the load of ``folder``'s inputs rejected, with their reasons."""
    return read_loads(spark, loaded_root(spark, folder), "rejects")

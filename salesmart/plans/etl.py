"""The warehouse load: calendar, dimensions, cleaning, validation, rejects and facts.

``run_etl`` is one batch load of a raw export into a warehouse folder (see
``salesmart.sources.warehouse`` for the layout). Every raw row ends up either
as a fact or as a reject with the first rule it breaks, so raw rows = facts +
rejects. Rerunning the same export appends its facts again with new sale_ids
and leaves the calendar unchanged.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.operators import quality
from salesmart.operators.bounds import facts_out_of_bounds
from salesmart.operators.cleaning import audit_counts, clean_sales, rejects, sold_in_month
from salesmart.plans.dimensions import latest_products, load_dim_sales_rep, load_dim_store
from salesmart.plans.star import build_dimensions, classify, loaded_facts
from salesmart.sources import warehouse as wh
from salesmart.sources.inputs import SalesInputs, read_master_csv


def load_dimensions(spark: SparkSession, inputs: SalesInputs, root: str) -> dict[str, DataFrame]:
    """Writes the calendar (only into an empty table) and the store, rep and product dimensions.

    Store and rep loads write new snapshots; the product load takes over the
    feed's versions that are newer than those stored. Returns the four
    dimensions as now stored.
    """
    built = build_dimensions(spark, inputs)
    wh.load_if_empty(spark, built["dim_date"], root, "dim_date")
    wh.write_snapshot(built["dim_store"], root, "dim_store")
    wh.write_snapshot(built["dim_sales_rep"], root, "dim_sales_rep")
    load_products(spark, inputs.product_master, root)
    return {name: wh.read_table(spark, root, name) for name in built}


def load_products(spark: SparkSession, product_master: DataFrame, root: str) -> None:
    """Merges a product feed into the product dimension; a product keeps its latest version, whichever feed brought it."""
    wh.upsert_snapshot(spark, latest_products(product_master), root, "dim_product", ["product_id"], version="updated_at")


def load_master_file(spark: SparkSession, path: str, root: str, table: str) -> None:
    """Merges one CSV file of master data into ``dim_product``, ``dim_sales_rep`` or ``dim_store``.

    Files may come in any order and lack columns (see ``read_master_csv``).
    Stores and reps that a file names take its values, others stay.
    """
    if table == "dim_product":
        load_products(spark, read_master_csv(spark, path, model.PRODUCT_MASTER_SCHEMA), root)
    elif table == "dim_sales_rep":
        wh.upsert_snapshot(spark, load_dim_sales_rep(read_master_csv(spark, path, model.REP_MASTER_SCHEMA)), root, table, ["rep_id"])
    else:
        wh.upsert_snapshot(spark, load_dim_store(read_master_csv(spark, path, model.STORE_MASTER_SCHEMA)), root, table, ["store_id"])


def star_checks(
    spark: SparkSession, dimensions: dict[str, DataFrame], clean: DataFrame, product_master: DataFrame
) -> dict[str, DataFrame]:
    """The five integrity checks of the star, keyed by check name."""
    return {
        "required": quality.check_required_columns(dimensions),
        "unique": quality.check_unique_keys(dimensions),
        "foreign_key": quality.check_foreign_keys(dimensions, clean, product_master),
        "domain": quality.check_store_type_domain(dimensions["dim_store"]),
        "bounds": quality.check_value_bounds(dimensions),
    }


def validate_star(spark: SparkSession, inputs: SalesInputs, strict: bool = False) -> DataFrame:
    """Summary of every integrity check; in strict mode raises when any check fails.

    Strict mode evaluates the summary before returning, so a caller that
    validates before writing writes nothing when the data breaks a rule.
    """
    d = build_dimensions(spark, inputs)
    summary = quality.validation_summary(star_checks(spark, d, clean_sales(inputs.raw), inputs.product_master))
    if strict:
        failed = [r["check_name"] for r in summary.filter(~F.col("passed")).collect()]
        if failed:
            raise quality.ValidationError(f"integrity checks failed: {', '.join(sorted(failed))}")
    return summary


@dataclass(frozen=True)
class LoadResult:
    """Counts of one load run (the audit) and where it wrote."""

    audit: dict[str, int]
    root: str


def _reason_counts(prefix: str) -> list:
    return [F.count_if(F.col("reason") == r).alias(f"{prefix}{r}") for r in model.REJECT_REASONS]


def run_etl(
    spark: SparkSession,
    inputs: SalesInputs,
    root: str,
    strict: bool = False,
    created_at: dt.datetime | None = None,
) -> LoadResult:
    """Loads one raw export into the warehouse at ``root`` and returns the audit counts.

    Steps: calendar (only if empty), dimensions, classification of every raw
    row, validation, rejects appended with their reason, facts appended with
    new distinct sale_ids. In strict mode any reject, failed integrity check
    or value that doesn't fit the fact table raises before anything is
    written. The audit is gathered with observed metrics while the writes run.
    """
    if strict:
        validate_star(spark, inputs, strict=True)
        planned = classify(inputs.raw, build_dimensions(spark, inputs))
        counts = audit_counts(planned).first().asDict()
        if counts["fact_rows"] != counts["raw_rows"]:
            raise quality.ValidationError(f"{counts['raw_rows'] - counts['fact_rows']} raw rows would be rejected")
        if not facts_out_of_bounds(planned).isEmpty():
            raise quality.ValidationError("some quantities, amounts or references don't fit the fact table")
    stored = load_dimensions(spark, inputs, root)
    classified = classify(inputs.raw, stored)  # a narrow pass, run again for the second write

    reject_obs = Observation("rejects")
    wh.append_rows(rejects(classified).observe(reject_obs, *_reason_counts("")), root, "rejects")
    fact_obs = Observation("facts")
    wh.append_facts(
        loaded_facts(classified, created_at=created_at),
        root,
        wh.next_sale_id(spark, root),
        observation=(fact_obs, [F.count(F.lit(1)).alias("fact_rows")]),
    )
    per_reason = {r: int(reject_obs.get.get(r, 0)) for r in model.REJECT_REASONS}
    facts = int(fact_obs.get.get("fact_rows", 0))
    raw = facts + sum(per_reason.values())
    audit = {"raw_rows": raw}
    audit.update({r: per_reason[r] for r in model.CLEANING_REASONS})
    audit["clean_rows"] = raw - sum(per_reason[r] for r in model.CLEANING_REASONS)
    audit.update({r: per_reason[r] for r in model.REJECT_REASONS[4:]})
    audit["fact_rows"] = facts
    return LoadResult(audit, root)


def reload_month(spark: SparkSession, inputs: SalesInputs, root: str, year: int, month: int) -> None:
    """Replaces one month of the fact table by facts built afresh from the raw export.

    Repairs a faulty or repeated load: whatever the month held, it then holds
    what one load of the whole export gives for it. Other months keep their
    facts, and readers see the old month until the new one is complete.
    """
    facts = loaded_facts(classify(sold_in_month(inputs.raw, year, month), load_dimensions(spark, inputs, root)))
    wh.append_facts(facts, root, wh.next_sale_id(spark, root), replaces=year * 100 + month)

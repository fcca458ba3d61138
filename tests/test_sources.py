"""Raw export files: CSV reading, landing unchanged, and the BI CSV export."""

from __future__ import annotations

import csv
import datetime as dt
import math
import os

import pytest

from salesmart import model
from salesmart.sources.files import land_raw_sales, read_csv, read_landed_raw_sales, write_csv
from salesmart.sources.inputs import read_raw_sales_csv
from tests import landing

HEADER = model.RAW_SALES_SCHEMA.fieldNames()

# Made-up export lines with padded, lower-case and empty values.
LINES = [
    ["100", "2023-01-02 02:00:00", " 2023-01-01  ", "1", "7", "3", "2.0", "5.0", "TXN-000000000001 "],
    ["100", "2023-01-02 02:00:00", "", "", "7", "", "NaN", "", "txn-000000000002"],
    ["200", "2023-01-03 02:00:00", "31/12/2023", "2", "-1", "4", "0.5", "75.0", ""],
]


def test_csv_export_files_read_with_declared_types(spark):
    folder = landing.new_folder("csv")
    with open(os.path.join(folder, "export.csv"), "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(HEADER)
        w.writerows(LINES)
    rows = read_raw_sales_csv(spark, folder).orderBy("ref_number").collect()
    assert read_raw_sales_csv(spark, folder).schema == model.RAW_SALES_SCHEMA
    by_ref = {r.ref_number: r for r in rows}
    first = by_ref["TXN-000000000001 "]
    assert first.sale_date == " 2023-01-01  " and first.exported_at == dt.datetime(2023, 1, 2, 2, 0)
    second = by_ref["txn-000000000002"]
    assert second.sale_date is None and second.store_id is None and math.isnan(second.quantity)
    assert second.discount_pct is None
    assert by_ref[None].product_id == -1 and by_ref[None].quantity == 0.5


def test_landing_keeps_rows_exactly(spark, small):
    raw = spark.read.schema(model.RAW_SALES_SCHEMA).parquet(os.path.join(small, "raw_sale_rows.parquet"))
    path = os.path.join(landing.new_folder("land"), "raw")
    land_raw_sales(raw, path)
    back = read_landed_raw_sales(spark, path)
    assert back.schema == model.RAW_SALES_SCHEMA
    assert back.exceptAll(raw).isEmpty() and raw.exceptAll(back).isEmpty()


def test_csv_export_round_trip_keeps_spaces_and_nulls(spark):
    df = spark.createDataFrame(
        [(2024, 1, " east", "Home, Garden", 3, None), (2024, 2, None, "", 1, None)],
        "fiscal_year int, month_number int, region string, category string, units_sold bigint, net_revenue decimal(24,2)",
    )
    path = os.path.join(landing.new_folder("bi"), "summary")
    write_csv(df, path)
    back = read_csv(spark, path, df)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
    with open(next(os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv"))) as fh:
        assert fh.readline().strip() == ",".join(df.columns)


def test_csv_columns_go_by_each_files_own_header(spark):
    folder = landing.new_folder("csv")
    older = [c for c in reversed(HEADER) if c not in ("quantity", "discount_pct")]
    with open(os.path.join(folder, "a.csv"), "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(older)
        w.writerow([dict(zip(HEADER, LINES[0]))[c] for c in older])
    with open(os.path.join(folder, "b.csv"), "w", newline="") as fh:
        fh.write(",".join(HEADER) + "\n" + '200,2023-05-03T02:00:00,"",2,5,4,\\N,\\N,"quantity"\n')
    old, new = read_raw_sales_csv(spark, folder).orderBy("batch_id").collect()
    assert (old.quantity, old.discount_pct, old.rep_id, old.sale_date) == (1.0, 0.0, 3, " 2023-01-01  ")
    assert (new.quantity, new.discount_pct, new.sale_date, new.ref_number) == (None, None, "", "quantity")


def test_csv_headers_with_other_spelling_and_columns(spark):
    folder = landing.new_folder("csv")
    names = model.RAW_SALES_SCHEMA.fieldNames()
    plain = landing.new_folder("csv")
    with open(os.path.join(plain, "a.csv"), "w") as fh:
        fh.write("batch_id,ref_number\n1,batch_id\n2,r2\n")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8-sig") as fh:
        fh.write(",".join(["till", "Clerk", *(f" {n.upper()} " for n in names)]) + "\n")
        fh.write(",".join(["7", "x", *("1" if n == "batch_id" else "r1" if n == "ref_number" else "" for n in names)]) + "\n")
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8-sig") as fh:
        fh.write("Batch_ID,ref_number\n2,r2\n")
    assert [(r.batch_id, r.ref_number) for r in read_raw_sales_csv(spark, folder).orderBy("batch_id").collect()] == [(1, "r1"), (2, "r2")]
    assert [(r.batch_id, r.ref_number) for r in read_raw_sales_csv(spark, plain).orderBy("batch_id").collect()] == [(1, "batch_id"), (2, "r2")]


def test_csv_file_without_header_is_an_error(spark):
    folder = landing.new_folder("csv")
    for name, text in (("a.csv", "batch_id,ref_number\n1,r1\n"), ("b.csv", "2,r2\n")):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    with pytest.raises(Exception, match="no header row"):
        read_raw_sales_csv(spark, folder).count()


def test_jobs_read_a_csv_export(spark, small):
    """The whole load gives the same from Parquet and from CSV files."""
    from salesmart import jobs

    folder = landing.new_folder("inputs")
    for name in model.INPUT_SCHEMAS:
        if name != "raw_sale_rows":
            os.symlink(os.path.join(small, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    raw = spark.read.parquet(os.path.join(small, "raw_sale_rows.parquet"))
    exact = {"header": "true", "nullValue": "\\N", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    raw.repartition(3).write.options(**exact).csv(os.path.join(folder, "raw_sale_rows.csv"))
    back = jobs.read_raw_sales(spark, folder)
    assert back.exceptAll(raw).isEmpty() and raw.exceptAll(back).isEmpty()
    assert jobs.etl_audit(spark, folder).collect() == jobs.etl_audit(spark, small).collect()

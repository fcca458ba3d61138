"""Loadable sale rows whose values don't fit the columns of the fact table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import model

MOST_UNITS = 2**31 - 1
MOST_MONEY = Decimal("999999999999.99")
LONGEST_REFERENCE = 50


def facts_out_of_bounds(classified: DataFrame) -> DataFrame:
    """One row per loadable raw row and fact column that can't hold its value, with column_name.

    ``classified`` comes from ``classify_raw_rows``. Amounts are worked out in
    wide decimals, so however large a number is, it is reported and stops
    nothing; a row whose quantity doesn't fit has no amounts to report.
    """
    units, price, cost = F.col("clean_quantity").cast("decimal(10,0)"), F.col("cur_price"), F.col("cur_cost")
    too_many = F.col("quantity") >= float(MOST_UNITS + 1)
    amounts = {
        "gross_revenue": units * price,
        "net_revenue": F.round(units * price * (F.lit(Decimal(100)) - F.col("clean_discount")) * F.lit(Decimal("0.01")), 2),
        "gross_profit": units * (price - cost),
    }
    failing = [F.when(too_many, "quantity")]
    failing += [F.when(~too_many & (F.abs(amount) > F.lit(MOST_MONEY)), name) for name, amount in amounts.items()]
    failing += [F.when(F.length("ref_number") > LONGEST_REFERENCE, "transaction_ref")]
    return classified.filter(F.col("reason").isNull()).select(
        *model.RAW_SALES_SCHEMA.fieldNames(), F.explode(F.array_compact(F.array(*failing))).alias("column_name")
    )

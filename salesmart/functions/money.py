"""Exact decimal arithmetic for money and percentages.

Spark rounds decimals half away from zero (``F.round``), which is the rule of
every report. Division of decimals keeps only a limited number of digits, so a
quotient is rounded once by Spark and then corrected with exact
multiplications; the result equals rounding the true rational quotient.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart import model


def _dec(value: str) -> Column:
    return F.lit(Decimal(value))


def ratio_half_up(num: Column, den: Column, scale: int, factor: int = 1) -> Column:
    """num * factor / den rounded half away from zero to ``scale`` places.

    Null when den is null or 0. Exact for decimal and integer inputs.
    """
    step = Decimal(1).scaleb(-scale)
    half = step / 2
    n = num * F.lit(factor) if factor != 1 else num
    an = F.abs(n)
    ad = F.abs(den)
    approx = F.round(F.try_divide(an, ad), scale).cast(f"decimal(30,{scale})")
    fixed = (
        F.when((approx + F.lit(half)) * ad <= an, approx + F.lit(step))
        .when((approx - F.lit(half)) * ad > an, approx - F.lit(step))
        .otherwise(approx)
    )
    signed = F.when((n < 0) != (den < 0), -fixed).otherwise(fixed)
    return F.when(ad == 0, F.lit(None)).otherwise(F.when(n == 0, F.lit(Decimal(0))).otherwise(signed))


def safe_percent(num: Column, den: Column, scale: int = 2) -> Column:
    """num / den * 100 to ``scale`` places; null when den is 0 or null."""
    out = model.PERCENT if scale == 2 else model.PERCENT_1DP
    return ratio_half_up(num, den, scale, factor=100).cast(out)


def growth_percent(current: Column, previous: Column) -> Column:
    """(current - previous) / previous * 100, 2 places; null when previous is null or 0."""
    return safe_percent(current - previous, previous)


def quota_status(actual: Column, quota: Column) -> Column:
    """Quota band of an amount: compares amounts, not a rounded percentage.

    A zero quota is exceeded by any amount; a null quota or null amount is below.
    """
    return (
        F.when(actual >= quota * F.lit(model.QUOTA_EXCEEDED_SHARE), F.lit(model.QUOTA_EXCEEDED))
        .when(actual >= quota, F.lit(model.QUOTA_MET))
        .when(actual >= quota * F.lit(model.QUOTA_NEAR_SHARE), F.lit(model.QUOTA_NEAR))
        .otherwise(F.lit(model.QUOTA_BELOW))
    )


def money_sum(col: str | Column) -> Column:
    """Sum of a 2-place money column, kept as decimal(24,2)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(model.MONEY_SUM)

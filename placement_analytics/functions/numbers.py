"""Ratios, rounding and percentages with the report's null and zero rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; null when the denominator is 0 or null."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def round6(x: Column) -> Column:
    """Round half away from zero to 6 decimals; null stays null."""
    return F.round(x, 6)


def whole_percent(numerator: Column, denominator: Column) -> Column:
    """(numerator / denominator) * 100 in double precision, rounded half up; 0 without a divisor."""
    pct = numerator.cast("double") / denominator.cast("double") * 100.0
    return F.when(denominator > 0, F.floor(pct + 0.5).cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def zero_if_null(x: Column) -> Column:
    return F.coalesce(x, F.lit(0).cast("bigint"))

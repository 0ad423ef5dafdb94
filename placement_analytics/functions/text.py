"""Display formatting for the dashboard's export-ready table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DASH = "—"  # em dash shown for missing values


def grouped_digits(x: Column) -> Column:
    """Integer with '.' between groups of three digits; null gives an em dash."""
    return F.coalesce(F.translate(F.format_number(x, 0), ",", "."), F.lit(DASH))


def percent_text(x: Column, decimals: int) -> Column:
    """x * 100 with a fixed number of decimals and '%', half up on the decimal value."""
    scaled = F.round(x.cast("decimal(38,18)") * F.lit(100), decimals).cast(f"decimal(38,{decimals})")
    return F.coalesce(F.concat(scaled.cast("string"), F.lit("%")), F.lit(DASH))


def label(name: Column, ident: Column) -> Column:
    """Name when non-empty, else the id as text when non-null and nonzero, else ''."""
    return F.coalesce(
        F.when(name != "", name),
        F.when(ident != 0, ident.cast("string")),
        F.lit(""),
    )

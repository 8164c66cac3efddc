"""Display labels for report tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands_label(col: Column) -> Column:
    """Number written with comma thousands separators and no decimals,
    rounded half to even (1234567.5 gives 1,234,568)."""
    rounded = F.bround(col.cast("double"), 0).cast("decimal(38,0)")
    return F.format_number(rounded, 0)


def indicator_label(col: Column) -> Column:
    """Readable name from an indicator name: underscores become spaces and
    each word is capitalized (cumulative_persons_fully_vaccinated gives
    Cumulative Persons Fully Vaccinated)."""
    return F.initcap(F.regexp_replace(col, "_", " "))


def decimal_label(col: Column, digits: int = 0) -> Column:
    """Number written with a fixed number of decimals and no separators,
    rounded half to even (2.5 gives 2, 0.25 with one decimal gives 0.2)."""
    return F.bround(col.cast("double"), digits).cast(f"decimal(38,{digits})").cast("string")

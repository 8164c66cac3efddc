"""Day parsing: year-month-day text with optional zero padding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_TEXT = r"^\d{4}-\d{1,2}-\d{1,2}\z"


def parse_day(col: Column) -> Column:
    """Text to DATE; NULL for anything that is not a real calendar day."""
    return F.when(col.rlike(_DAY_TEXT), col.try_cast("date"))


def is_valid_day_text(col: Column) -> Column:
    """True when the text is a real calendar day (NULL for NULL input)."""
    return F.when(col.isNotNull(), parse_day(col).isNotNull())


def parse_day_or_fail(col: Column, what: str = "date") -> Column:
    """Text to DATE, failing the job on a non-NULL text that is not a real day."""
    parsed = parse_day(col)
    return F.when(
        col.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"invalid {what}: "), col)).cast("date"),
    ).otherwise(parsed)


def day_text(col: Column) -> Column:
    """Canonical yyyy-MM-dd text of a day text with optional padding."""
    return parse_day(col).cast("string")

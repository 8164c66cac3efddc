"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number with optional sign, digits with an optional point (or a
# point and digits) and an optional exponent, or inf/infinity in any case.
# Anything else (thousands separators, underscores, hex, type suffixes such as
# "1d", words) is not a number, even where a plain cast would accept it.
NUMBER_TEXT = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)\s*$"


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL, so sums, comparisons and counts skip it."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def is_missing(col: Column) -> Column:
    """True when a double is NULL or NaN."""
    return col.isNull() | F.isnan(col)


def coerce_numeric(col: Column, data_type: T.DataType) -> Column:
    """Cast any column to a double, turning what is not a number into NULL.

    Text passes a strict number pattern first; booleans become 1 and 0; dates
    and timestamps are not numbers. NaN becomes NULL.
    """
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return nan_to_null(col.cast("double"))
    if isinstance(data_type, T.NumericType):
        return col.cast("double")
    if isinstance(data_type, T.BooleanType):
        return col.cast("int").cast("double")
    if isinstance(data_type, T.StringType):
        trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
        return F.when(col.rlike(NUMBER_TEXT), nan_to_null(trimmed.try_cast("double")))
    return F.lit(None).cast("double")


def round_half_away(col: Column, scale: int = 2) -> Column:
    """Round to `scale` decimals, halves away from zero."""
    return F.round(col, scale)

"""Row filters with missing-value rules made explicit.

SQL three-valued logic drops a row whose predicate is NULL; these helpers
state what happens to missing values instead of leaving it implicit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Keep rows where every listed column is non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_in(df: DataFrame, col: str, values) -> DataFrame:
    """Keep rows whose column is one of `values` (NULL never is)."""
    return df.where(F.col(col).isin(*values))


def filter_not_in(df: DataFrame, col: str, values) -> DataFrame:
    """Drop rows whose column is one of `values`; a NULL column is kept."""
    return df.where(~F.coalesce(F.col(col).isin(*values), F.lit(False)))


def filter_positive(df: DataFrame, col: str = "value") -> DataFrame:
    """Keep rows with a value above zero; NULL and NaN never pass."""
    c = F.col(col)
    return df.where((c > 0) & ~F.isnan(c))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Keep rows whose column equals `value` exactly."""
    return df.where(F.col(col) == F.lit(value))

"""Wide to long reshaping.

`wide_to_long` turns one row per location and day into one row per location,
day, coordinates, indicator and numeric value, then removes repeated rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.defaults import ID_COLUMNS, REQUIRED_COLUMNS
from epiframe.functions.numeric import coerce_numeric
from epiframe.functions.text import normalize_key
from epiframe.operators.partitions import dealt_by_key

log = logging.getLogger(__name__)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def measure_columns(df: DataFrame, ids=ID_COLUMNS) -> list[str]:
    """Every column that is not an id column is a measure."""
    return [c for c in df.columns if c not in ids]


def unpivot_wide(df: DataFrame, ids=ID_COLUMNS, measures=None,
                 name_col: str = "indicator", value_col: str = "value",
                 coerce: bool = True) -> DataFrame:
    """One row per id tuple and measure, missing cells kept as NULL rows.

    Measures are coerced to double first (text that is not a number becomes
    NULL) so mixed types can share one value column. Built as one `stack`
    generator rather than a many-branch expand, which keeps the plan flat
    and fast for extracts with hundreds of columns.
    """
    missing = [c for c in ids if c not in df.columns]
    if missing:
        raise ValueError(f"id columns missing from the input: {missing}")
    measures = list(measures) if measures is not None else measure_columns(df, ids)
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = []
    for m in measures:
        v = coerce_numeric(_q(m), types[m]) if coerce else _q(m)
        cells += [F.lit(m), v.cast("double")]
    return df.select(*[_q(c) for c in ids],
                     F.stack(F.lit(len(measures)), *cells).alias(name_col, value_col))


def validate_wide(df: DataFrame, required=REQUIRED_COLUMNS) -> list[str]:
    """Warn, without failing, about required columns absent from the input."""
    absent = [c for c in required if c not in df.columns]
    for c in absent:
        log.warning("required column missing from the wide extract: %s", c)
    return absent


def wide_to_long(df: DataFrame, ids=ID_COLUMNS, measures=None,
                 key_column: str = "location_key", layout: str = "ids", row_count: int | None = None) -> DataFrame:
    """Validate, normalize the key, unpivot, coerce and deduplicate.

    A missing key or date column is warned about and left NULL; missing
    coordinates fail. Output columns: the four id columns, `indicator` and `value` (double).
    Repeated rows are removed over all six columns with NULL equal to NULL, so
    rows that differ only in raw key spelling or in junk text collapse.

    `layout` picks where the one shuffle happens:
      * "ids" (default): bring wide rows with equal normalized id columns
        together before the generator, in more tasks the more cells there are.
        The exchange moves wide rows (far fewer bytes), the distinct after the
        generator needs no exchange, and each task's share of it stays small.
      * "cells": deduplicate the long rows. Partial aggregation collapses
        repeats before the exchange, for which a task needs memory for all
        cells of its input split. The exchange key includes the indicator and
        value; use it when one id tuple holds a large share of the rows.

    `row_count` is the number of wide rows, for callers whose `df` is costly to count.
    """
    validate_wide(df)
    missing = [c for c in ("latitude", "longitude") if c not in df.columns]
    if missing:
        raise ValueError(f"wide extract lacks coordinate columns {missing}")
    absent = [c for c in ids if c not in df.columns]
    df = df.withColumns({c: F.lit(None).cast("string") for c in absent})
    if key_column not in absent:
        df = df.withColumn(key_column, normalize_key(_q(key_column)))
    if layout == "ids":
        cells = len(measures or measure_columns(df, ids)) * (df.count() if row_count is None else row_count)
        df = dealt_by_key(df, *[_q(c) for c in ids], count=cells)
    elif layout != "cells":
        raise ValueError(f"unknown layout {layout!r}")
    return unpivot_wide(df, ids, measures).dropDuplicates()


def facts_by_day(facts: DataFrame, indicators) -> DataFrame:
    """One row per location and day and one column per indicator, from facts
    that hold each (location_key, date, indicator) once. An absent or missing
    value is NULL; other indicators add neither rows nor columns."""
    cells = [F.max(F.when(F.col("indicator") == i, F.col("value"))).alias(i) for i in indicators]
    return facts.where(F.col("indicator").isin(*indicators)).groupBy("location_key", "date").agg(*cells)

"""Grouped sums and means, pivots, fills and orderings used by the reports.

Grouping follows the usual report conventions: groups with a NULL key are
dropped, sums of groups with no values are 0, and pivot columns are given
explicitly (sorted), so no discovery job runs and an indicator with no rows
still gets its column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from epiframe.operators.joins import bounded_broadcast


def dedup_rows(df: DataFrame, subset=None) -> DataFrame:
    """Whole-row (or `subset`) distinct; NULL equals NULL."""
    return df.dropDuplicates(subset) if subset else df.dropDuplicates()


def sum_by_key(df: DataFrame, key: str, value: str = "value", drop_null_keys: bool = True) -> DataFrame:
    """Sum of `value` per key (0 for a group without values)."""
    src = df.where(F.col(key).isNotNull()) if drop_null_keys else df
    return src.groupBy(key).agg(F.coalesce(F.sum(value), F.lit(0.0)).alias(value))


def pivot_sum(df: DataFrame, index: str, columns: str, values, value: str = "value") -> DataFrame:
    """index x columns matrix of sums; absent cells stay NULL."""
    vals = sorted(values)
    return df.groupBy(index).pivot(columns, vals).agg(F.sum(value)).select(index, *vals)


def pivot_mean(df: DataFrame, index: str, columns: str, values, value: str = "value",
               rows: str | None = None) -> DataFrame:
    """index x columns matrix of means; absent cells stay NULL. Where `value`
    holds sums already, `rows` names the column with the rows behind each."""
    vals = sorted(values)
    mean = F.avg(value) if rows is None else F.sum(value) / F.sum(rows)
    return df.groupBy(index).pivot(columns, vals).agg(mean).select(index, *vals)


def fill_nulls(df: DataFrame, columns, value: float = 0.0) -> DataFrame:
    """Replace NULL cells of the given columns."""
    return df.na.fill(value, subset=list(columns))


def sort_desc(df: DataFrame, by: str, key: str, position: str = "position") -> DataFrame:
    """Rank rows by `by` descending, ties by `key` ascending, as a 1-based
    `position` column. Meant for small results (one row per country): the
    ranking window runs over a single partition."""
    w = Window.orderBy(F.desc(by), F.asc(key))
    return df.withColumn(position, F.row_number().over(w).cast("int"))


def sort_by_last_column(df: DataFrame, key: str, position: str = "position") -> DataFrame:
    """Rank a matrix by its last column descending (ties by `key`)."""
    return sort_desc(df, df.columns[-1], key, position)


def population_inner_join(totals: DataFrame, population: DataFrame, key: str = "country") -> DataFrame:
    """Inner join with the population lookup on exact key text; keys on
    one side only are dropped. The lookup is broadcast when small."""
    pop = bounded_broadcast(population.select(key, "population"))
    return totals.join(pop, key, "inner")

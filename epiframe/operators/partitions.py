"""Shuffles whose tasks stay small however large the table is."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_A_TASK = 500_000


def dealt_by_key(rows: DataFrame, *keys, count: int | None = None) -> DataFrame:
    """Bring rows with equal keys together, in more partitions the more rows there are.

    Use it before grouping by these keys, or by more, where most groups are
    small. Grouping alone collects groups before its shuffle as well, which
    saves nothing there and needs memory for a whole input split. `count` is
    the number of rows that the tasks will hold, where it isn't that of `rows`.
    """
    parts = (rows.count() if count is None else count) // ROWS_A_TASK + 1
    if parts == 1:
        return rows
    return rows.repartition(max(parts, rows.sparkSession.sparkContext.defaultParallelism), *keys)

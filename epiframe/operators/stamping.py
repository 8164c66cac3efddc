"""Audit stamps added to every loaded row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from epiframe.defaults import AUDIT_COLUMNS, LONG_COLUMNS

# monotonically_increasing_id() keeps the row's place in its partition below this bit.
_PLACE_BITS = 33


def load_time_column(load_time: dt.datetime | None = None):
    """The load time: injected for reproducible runs, else the query's
    current timestamp (one value for the whole query)."""
    if load_time is None:
        return F.current_timestamp()
    return F.lit(load_time).cast("timestamp")


def audit_columns(df: DataFrame, user_id: str, source: str,
                  load_time: dt.datetime | None = None) -> DataFrame:
    """created_at = updated_at = commit_dt = load time; record_id unique within
    the load; user_id and source as given. One projection."""
    t = load_time_column(load_time)
    out = df.select(*[F.col(c) for c in LONG_COLUMNS],
                    t.alias("created_at"), t.alias("updated_at"),
                    F.monotonically_increasing_id().alias("record_id"),
                    t.alias("commit_dt"), F.lit(user_id).cast("string").alias("user_id"),
                    F.lit(source).cast("string").alias("source"))
    return out.select(*LONG_COLUMNS, *AUDIT_COLUMNS)


def numbered(rows: DataFrame, first_id: int) -> DataFrame:
    """Add `record_id`, without gaps from `first_id`.

    `rows` must be checkpointed, so that its partitions stay as they are: the
    rows before each partition are counted first, one small row a partition.
    """
    placed = rows.withColumns({"_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id()})
    before = F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = placed.groupBy("_part").count().select("_part", F.coalesce(before, F.lit(0)).alias("_start"))
    place = F.col("_place").bitwiseAND(F.lit(2 ** _PLACE_BITS - 1))
    return (placed.join(F.broadcast(starts), "_part")
            .select(*rows.columns, (F.lit(first_id) + F.col("_start") + place).alias("record_id")))

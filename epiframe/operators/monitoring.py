"""Activity tracing: the audit table, its report and denied-access alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from epiframe.functions.numeric import nan_to_null
from epiframe.sources.tables import path_exists, read_table

AUDIT_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("user_id", T.StringType(), True),
    T.StructField("action", T.StringType(), False),
    T.StructField("outcome", T.StringType(), False),
    T.StructField("source", T.StringType(), True),
    T.StructField("row_count", T.LongType(), True),
    T.StructField("detail", T.StringType(), True),
])


class AuditLog:
    """An append-only audit table at a path: one row per recorded event."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def record(self, user_id, action: str, outcome: str, source=None, row_count=None,
               detail=None, ts: dt.datetime | None = None) -> None:
        ts = ts or dt.datetime.now(dt.timezone.utc)
        row = [(ts, user_id, action, outcome, source, row_count, detail)]
        (self.spark.createDataFrame(row, AUDIT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.path))

    def read(self) -> DataFrame:
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.path)


def audit_report(events: DataFrame) -> DataFrame:
    """Per (user, action, outcome): distinct events with first and last time.

    Rows repeating an event_id are one event. Partial aggregation runs before
    the exchange, so a user holding a large share of events does not gather
    its raw rows in one task.
    """
    return (events.groupBy("user_id", "action", "outcome")
            .agg(F.count_distinct("event_id").alias("events"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def denied_alerts(events: DataFrame, window: str = "1 hour", threshold: int = 3,
                  watermark: str | None = None) -> DataFrame:
    """Users with at least `threshold` denied events in a tumbling window.

    Works on a batch or a streaming DataFrame. Repeats of an event_id count
    once. With `watermark`, state is bounded: events later than the watermark
    are dropped, and in append mode a window is emitted once it closes.
    """
    denied = F.col("outcome") == "denied"
    seen = events.select("event_id", F.col("ts").cast("timestamp").alias("ts"), "user_id", "outcome")
    if watermark is not None:
        # Allowed events stay in the stream: they too move the watermark that closes windows.
        seen = seen.withWatermark("ts", watermark).dropDuplicatesWithinWatermark(["event_id"])
    else:
        seen = seen.where(denied).dropDuplicates(["event_id"])
    counts = (seen.groupBy(F.window("ts", window).alias("w"), "user_id")
              .agg(F.count_if(denied).alias("denials")))
    return (counts.where(F.col("denials") >= threshold)
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "user_id", "denials"))


def append_stage_metrics(history_path: str, metrics: DataFrame) -> None:
    """Append the stages of load runs to the stored history. Stages that it
    holds already are left as they are, so appending a run again adds nothing."""
    spark = metrics.sparkSession
    new = metrics.dropDuplicates(["run_id", "stage"])
    if path_exists(spark, history_path):
        new = new.join(read_table(spark, history_path).select("run_id", "stage"), ["run_id", "stage"], "left_anti")
    new.select(*metrics.columns).write.mode("append").parquet(history_path)


def compare_with_previous_run(history: DataFrame) -> DataFrame:
    """Every run's stages beside the time of the latest earlier run with the
    same source and stage that has one.

    The search runs within each day, and the last time of each day is carried
    to the days after it. So a source that holds a large share of the runs is
    spread over its days.
    """
    runs = (history.dropDuplicates(["run_id", "stage"]).withColumn("seconds", nan_to_null(F.col("seconds")))
            .withColumn("_day", F.to_date("started_at")))
    order = ["started_at", "run_id"]
    earlier = Window.unboundedPreceding, -1
    in_day = Window.partitionBy("source", "stage", "_day").orderBy(*order).rowsBetween(*earlier)
    over_days = Window.partitionBy("_source", "_stage").orderBy("_on").rowsBetween(*earlier)
    timed = F.when(F.col("seconds").isNotNull(), F.struct(*order, "seconds"))
    days = (runs.groupBy(F.col("source").alias("_source"), F.col("stage").alias("_stage"), F.col("_day").alias("_on"))
            .agg(F.max(timed).alias("_latest"))
            .withColumn("_carried", F.last("_latest.seconds", ignorenulls=True).over(over_days)))
    same = (F.col("source").eqNullSafe(F.col("_source")) & F.col("stage").eqNullSafe(F.col("_stage"))
            & F.col("_day").eqNullSafe(F.col("_on")))
    previous = F.coalesce(F.last("seconds", ignorenulls=True).over(in_day), F.col("_carried"))
    return (runs.join(days, same, "left").withColumn("previous_seconds", previous)
            .select("run_id", "stage", "started_at", "source", "row_count", "column_count", "seconds",
                    "previous_seconds", F.try_divide("seconds", "previous_seconds").alias("ratio")))


def merged_spans(spans: DataFrame, keys, gap: str = "10 minutes") -> DataFrame:
    """Join spans (keys, burst_start, burst_end, denials) that start less than `gap` after those before end."""
    order = Window.partitionBy(*keys).orderBy("burst_start", "burst_end")
    before = F.max("burst_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("burst_start") >= before + F.expr(f"interval {gap}"), F.lit(False))
    return (spans.withColumn("_apart", apart.cast("int")).withColumn("_burst", F.sum("_apart").over(order))
            .groupBy(*keys, "_burst").agg(F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"),
                                          F.sum("denials").alias("denials")).drop("_burst"))


def denial_spans(denied: DataFrame, gap: str = "10 minutes") -> DataFrame:
    """Per user, the longest runs of denied events (event_id, ts, user_id), each
    less than `gap` after the one before; a run may be a single event.

    Runs are found by user and day first and joined across days afterwards, so
    a user with a large share of all events isn't sorted in one task.
    """
    single = denied.select("user_id", F.to_date("ts").alias("_day"), F.col("ts").alias("burst_start"),
                           F.col("ts").alias("burst_end"), F.lit(1).cast("long").alias("denials"))
    return merged_spans(merged_spans(single, ("user_id", "_day"), gap).drop("_day"), ("user_id",), gap)

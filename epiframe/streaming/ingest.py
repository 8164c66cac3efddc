"""Incremental ingest: wide extract files -> long rows -> the stored table.

The stream itself keeps no state. Each batch is compared with the stored rows
of the days it covers, so the ingest can run without end: what it must
remember is the stored table, not a growing state beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from epiframe.defaults import AUDIT_COLUMNS, DEFAULT_USER, ID_COLUMNS, LONG_COLUMNS
from epiframe.functions.text import normalize_key
from epiframe.operators.joins import bounded_broadcast, null_safe_on
from epiframe.operators.reshape import wide_to_long
from epiframe.operators.stamping import numbered
from epiframe.sources.tables import path_exists, read_table
from epiframe.sources.wide import WIDE_SCHEMA, read_options, typed_wide
from epiframe.sources.workspace import shared_root

STORED_SCHEMA = ("location_key string, date string, latitude double, longitude double, indicator string, "
                 "value double, created_at timestamp, updated_at timestamp, record_id bigint, "
                 "commit_dt timestamp, user_id string, source string, batch_id bigint")

NEXT_IDS = "_next_ids"  # Spark leaves folders with an underscore out of a table
MOST_LISTED_DATES = 1000


def wide_stream(spark: SparkSession, source_dir: str, schema: T.StructType = WIDE_SCHEMA, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The wide files arriving in `source_dir`, read like `read_wide` does.

    A stream needs its columns up front. Where the extracts have other
    columns than the declared ones, pass the schema of one that has arrived:
    `read_wide(spark, path).schema`.
    """
    if fmt == "csv":
        names = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
        reader = read_options(spark.readStream, fmt).schema(names)
    else:
        reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return typed_wide(reader.load(source_dir), schema)


def not_stored(rows: DataFrame, stored: DataFrame, arrived: DataFrame | None = None) -> DataFrame:
    """Long rows that `stored` lacks, NULL equal to NULL.

    Only the stored rows of the dates in `rows` are read. Dates are text and
    may be junk: where there are more than a filter should list, the whole span
    from the first to the last is read. Most batches bring places and days that
    are new, so the long rows are compared for those only that are stored already.
    `arrived` holds the id columns of `rows`, where a smaller table has them.
    """
    arrived = (rows if arrived is None else arrived).select(*ID_COLUMNS)
    dates = [row["date"] for row in arrived.select("date").distinct().limit(MOST_LISTED_DATES + 1).collect()]
    if len(dates) > MOST_LISTED_DATES:
        first, last = arrived.agg(F.min("date"), F.max("date")).first()
        same_dates = F.col("date").isNull() | F.col("date").between(first, last)
    else:
        same_dates = F.col("date").isin([date for date in dates if date is not None])
        if None in dates:
            same_dates = same_dates | F.col("date").isNull()
    old = stored.where(same_dates).select(*LONG_COLUMNS)
    known = old.select(*ID_COLUMNS).distinct()
    known = known.join(arrived, null_safe_on(known, arrived, ID_COLUMNS), "left_semi").checkpoint()
    old = bounded_broadcast(old.join(bounded_broadcast(known), null_safe_on(old, known, ID_COLUMNS), "left_semi"))
    return rows.join(old, null_safe_on(rows, old, LONG_COLUMNS), "left_anti")


def _next_id(stored: DataFrame, table_path: str, batch_id: int) -> int:
    """The first free record id, from the note that each batch leaves beside its rows."""
    spark, notes = stored.sparkSession, f"{table_path}/{NEXT_IDS}"
    if path_exists(spark, notes):
        found = spark.read.schema("next_id bigint, batch_id bigint").parquet(notes).where(F.col("batch_id") != batch_id)
        return found.agg(F.coalesce(F.max("next_id"), F.lit(0))).first()[0]
    return stored.agg(F.coalesce(F.max("record_id") + 1, F.lit(0))).first()[0]


def store_batch(wide: DataFrame, batch_id: int, table_path: str, user_id: str = DEFAULT_USER,
                source: str = "stream") -> None:
    """Store the long rows of one batch that the table lacks.

    Each batch has its own folder, its files in order of date, so that later
    batches read only those with their own dates. A batch that runs again after
    a failure leaves that folder out of the comparison and replaces it.
    """
    spark = wide.sparkSession
    shared_root(spark)
    rows, next_id = wide_to_long(wide), 0
    if path_exists(spark, table_path):
        stored = spark.read.schema(STORED_SCHEMA).parquet(table_path).where(F.col("batch_id") != batch_id)
        next_id = _next_id(stored, table_path, batch_id)
        rows = not_stored(rows, stored, wide.withColumn("location_key", normalize_key(F.col("location_key"))))
    rows = rows.checkpoint()
    t = F.current_timestamp()
    stamps = {"created_at": t, "updated_at": t, "commit_dt": t, "user_id": F.lit(user_id), "source": F.lit(source)}
    (numbered(rows, next_id).withColumns(stamps).select(*LONG_COLUMNS, *AUDIT_COLUMNS)
     .repartitionByRange("date", "location_key").sortWithinPartitions("date")
     .write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}"))
    (rows.agg((F.count("*") + next_id).alias("next_id")).write.mode("overwrite")
     .parquet(f"{table_path}/{NEXT_IDS}/batch_id={batch_id}"))


def start_wide_ingest(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                      user_id: str = DEFAULT_USER, source: str = "stream", schema: T.StructType = WIDE_SCHEMA,
                      fmt: str = "parquet", max_files_per_trigger: int | None = None,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest; returns the running query.

    Batches are cut off from their input with checkpoints in the shared
    folder. For a stream that runs for long, start the session with
    `spark.cleaner.referenceTracking.cleanCheckpoints=true`, so that Spark
    removes those of finished batches.
    """
    def write_batch(wide: DataFrame, batch_id: int) -> None:
        store_batch(wide, batch_id, table_path, user_id, source)

    w = (wide_stream(spark, source_dir, schema, fmt, max_files_per_trigger).writeStream
         .foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored table written by the ingest, in its twelve columns."""
    return read_table(spark, table_path).select(*LONG_COLUMNS, *AUDIT_COLUMNS)

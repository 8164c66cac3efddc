"""The load chain: extract the wide extract, validate, transform to long
form, check the user, stamp audit columns and overwrite the stored table.

The whole chain is one lazy plan ending in one write job. Row counts of
every stage and the validation results are gathered by observations on that
same job, so reporting them costs no extra pass over the data.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.defaults import ALLOWED_USERS, AUDIT_COLUMNS, DEFAULT_SOURCE, DEFAULT_USER, LONG_COLUMNS
from epiframe.operators.monitoring import AuditLog, append_stage_metrics
from epiframe.operators.quality import row_has_missing
from epiframe.operators.reshape import validate_wide, wide_to_long
from epiframe.operators.stamping import audit_columns
from epiframe.sources.tables import path_exists, read_table, write_table
from epiframe.sources.wide import read_wide

log = logging.getLogger(__name__)

MODES = ("extract", "transform", "load", "full", "summary")


def check_access(user_id: str, allowed=ALLOWED_USERS, audit: AuditLog | None = None,
                 action: str = "load", source: str | None = None) -> None:
    """Exact match against the allow-list; a denial is audited and raises."""
    if user_id not in allowed:
        if audit is not None:
            audit.record(user_id, action, "denied", source, detail="user not in allow-list")
        raise PermissionError(f"access denied for user {user_id!r}")


@dataclasses.dataclass
class StageMetric:
    stage: str
    row_count: int
    column_count: int
    seconds: float


@dataclasses.dataclass
class LoadResult:
    """What one load run produced."""
    path: str
    missing_columns: list
    has_nulls: bool
    rows_with_nulls: int
    stages: list
    rows_with_nulls_frame: DataFrame | None = None

    def validation_table(self, spark: SparkSession) -> DataFrame:
        """One row: required columns that the extract lacks, whether any cell
        is missing and how many rows have a missing cell."""
        return spark.createDataFrame([(self.missing_columns, self.has_nulls, self.rows_with_nulls)],
                                     "missing_columns array<string>, has_nulls boolean, rows_with_nulls bigint")

    def stage_table(self, spark: SparkSession, with_seconds: bool = True) -> DataFrame:
        fields = [T.StructField("stage", T.StringType(), False),
                  T.StructField("row_count", T.LongType(), False),
                  T.StructField("column_count", T.IntegerType(), False)]
        if with_seconds:
            fields.append(T.StructField("seconds", T.DoubleType(), False))
        rows = [(m.stage, m.row_count, m.column_count) + ((m.seconds,) if with_seconds else ())
                for m in self.stages]
        return spark.createDataFrame(rows, T.StructType(fields))


def load_long(spark: SparkSession, long_df: DataFrame, dest: str, user_id: str = DEFAULT_USER,
              source: str = DEFAULT_SOURCE, allowed=ALLOWED_USERS, audit: AuditLog | None = None,
              load_time: dt.datetime | None = None, fmt: str = "parquet",
              observation: Observation | None = None, keep_columns: bool = False) -> int:
    """Authorized overwrite of `dest` with `long_df` plus audit stamps.

    All stored rows are replaced. With `keep_columns` the columns that the
    stored table has and the load lacks stay, NULL in every row.

    The user is checked before anything is written; a denied user gets a
    PermissionError, no table, and a denied audit entry. Returns the number
    of rows written, taken from an observation on the write job itself.
    """
    check_access(user_id, allowed, audit, "load", source)
    obs = observation or Observation("load")
    stamped = audit_columns(long_df, user_id, source, load_time).observe(
        obs, F.count(F.lit(1)).alias("rows"))
    if keep_columns and path_exists(long_df.sparkSession, dest):
        stored = read_table(long_df.sparkSession, dest, fmt, merge_schema=fmt == "parquet").schema
        stamped = stamped.select("*", *[F.lit(None).cast(f.dataType).alias(f.name)
                                        for f in stored.fields if f.name not in stamped.columns])
    write_table(stamped, dest, mode="overwrite", fmt=fmt)
    rows = int(obs.get["rows"])
    if audit is not None:
        audit.record(user_id, "load", "ok", source, rows, detail=dest)
    log.info("load by %s from %s: %d rows to %s", user_id, source, rows, dest)
    return rows


def run_load_chain(spark: SparkSession, source_path: str, dest: str, user_id: str = DEFAULT_USER,
                   source: str = DEFAULT_SOURCE, allowed=ALLOWED_USERS,
                   audit: AuditLog | None = None, load_time: dt.datetime | None = None,
                   source_format: str = "parquet", fmt: str = "parquet",
                   layout: str = "ids", keep_columns: bool = False,
                   history_path: str | None = None) -> LoadResult:
    """Extract, validate, transform and load in one write job. The measures
    are the extract's own columns; see `load_long` for `keep_columns`. The
    run's stage metrics are appended to the history at `history_path`, with
    the start time in microseconds as the run's id."""
    check_access(user_id, allowed, audit, "load", source)
    started = dt.datetime.now(dt.timezone.utc)
    t0 = time.perf_counter()
    ext_obs = Observation("extract")
    wide = read_wide(spark, source_path, source_format)
    missing_cols = validate_wide(wide)
    wide_obs = wide.observe(ext_obs, F.count(F.lit(1)).alias("rows"),
                            F.coalesce(F.bool_or(row_has_missing(wide)), F.lit(False)).alias("has_nulls"),
                            F.count_if(row_has_missing(wide)).alias("rows_with_nulls"))
    t1 = time.perf_counter()
    tr_obs = Observation("transform")
    long_df = wide_to_long(wide_obs, layout=layout, row_count=wide.count()).observe(tr_obs, F.count(F.lit(1)).alias("rows"))
    t2 = time.perf_counter()
    load_obs = Observation("load")
    rows = load_long(spark, long_df, dest, user_id, source, allowed, audit, load_time, fmt, load_obs,
                     keep_columns)
    t3 = time.perf_counter()
    ext = ext_obs.get
    stages = [StageMetric("extract", int(ext["rows"]), len(wide.columns), t1 - t0),
              StageMetric("transform", int(tr_obs.get["rows"]), len(LONG_COLUMNS), t2 - t1),
              StageMetric("load", rows, len(LONG_COLUMNS) + len(AUDIT_COLUMNS), t3 - t2)]
    result = LoadResult(dest, missing_cols, bool(ext["has_nulls"]), int(ext["rows_with_nulls"]),
                        stages, wide.where(row_has_missing(wide)))
    if history_path is not None:
        append_stage_metrics(history_path, result.stage_table(spark).select(
            F.unix_micros(F.lit(started)).alias("run_id"), F.lit(started).alias("started_at"),
            F.lit(source).alias("source"), "stage", "row_count", "column_count", "seconds"))
    return result


def run_mode(spark: SparkSession, mode: str, source_path: str, dest: str,
             user_id: str = DEFAULT_USER, source: str = DEFAULT_SOURCE, **kwargs):
    """Entry by mode: extract, transform, load, full run or summary.

    extract -> wide DataFrame; transform -> long DataFrame; load -> the long
    DataFrame after it has been written; full -> (wide, long) after the
    write; summary -> the summary tables of the stored table. Unknown modes
    raise ValueError.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
    if mode == "summary":
        from epiframe.operators.profile import summary_report
        return summary_report(read_table(spark, dest))
    if mode in ("load", "full"):
        check_access(user_id, kwargs.get("allowed", ALLOWED_USERS), kwargs.get("audit"),
                     "load", source)
    wide = read_wide(spark, source_path, kwargs.get("source_format", "parquet"))
    if mode == "extract":
        return wide
    long_df = wide_to_long(wide, layout=kwargs.get("layout", "ids"))
    if mode == "transform":
        return long_df
    run_load_chain(spark, source_path, dest, user_id, source, **kwargs)
    return long_df if mode == "load" else (wide, long_df)

"""Extract, transform and load jobs over the wide extract."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from epiframe.defaults import ALLOWED_USERS, DEFAULT_SOURCE, DEFAULT_USER, LONG_COLUMNS, NULL_TOKENS
from epiframe.operators import quality
from epiframe.operators.monitoring import AuditLog
from epiframe.operators.reshape import wide_to_long
from epiframe.plans import etl
from epiframe.plans.sql_parts import key
from epiframe.sources.tables import read_named, read_table, table_path, write_table
from epiframe.sources.wide import WIDE_SCHEMA, read_wide
from epiframe.sources.workspace import fresh_dir

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_NUMBER = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)\s*$"


def _clean_sql(f) -> str:
    c = f.name
    if f.dataType.typeName() == "string" and c != "location_key":
        return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"
    if f.dataType.typeName() == "double":
        return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
    return c


WIDE_EXTRACT_SQL = ("SELECT " + ",\n  ".join(_clean_sql(f) for f in WIDE_SCHEMA.fields)
                    + "\nFROM observations_wide")

_MEASURES = [f for f in WIDE_SCHEMA.fields if f.name not in ("location_key", "date", "latitude", "longitude")]


def _coerce_sql(f) -> str:
    c = f.name
    if f.dataType.typeName() == "string":
        return (f"CASE WHEN regexp_matches({c}, '{_NUMBER}') THEN "
                f"try_cast(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS {c}")
    return f"CAST({c} AS DOUBLE) AS {c}"


WIDE_TO_LONG_TRANSFORM_SQL = f"""WITH w AS ({WIDE_EXTRACT_SQL}),
c AS (SELECT {key('location_key')} AS location_key, date, latitude, longitude,
  {', '.join(_coerce_sql(f) for f in _MEASURES)} FROM w),
u AS (SELECT * FROM c UNPIVOT INCLUDE NULLS (value FOR indicator IN
      ({', '.join(f.name for f in _MEASURES)})))
SELECT DISTINCT location_key, date, latitude, longitude, indicator, value FROM u"""

STAGE_SHAPE_SQL = f"""SELECT 'extract' AS stage, count(*) AS row_count, 36 AS column_count FROM observations_wide
UNION ALL SELECT 'transform', count(*), 6 FROM ({WIDE_TO_LONG_TRANSFORM_SQL})
UNION ALL SELECT 'load', count(*), 12 FROM ({WIDE_TO_LONG_TRANSFORM_SQL})"""

LOAD_RECONCILIATION_SQL = f"""WITH w AS ({WIDE_EXTRACT_SQL}),
cells AS (SELECT indicator, text, text IS NOT NULL AND (CASE WHEN regexp_matches(text, '{_NUMBER}')
    THEN try_cast(regexp_replace(text, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END) IS NULL AS lost
  FROM (SELECT {', '.join(f"CAST({f.name} AS VARCHAR) AS {f.name}" for f in _MEASURES)} FROM w)
  UNPIVOT INCLUDE NULLS (text FOR indicator IN ({', '.join(f.name for f in _MEASURES)}))),
top AS (SELECT indicator, text FROM cells WHERE lost GROUP BY indicator, text
  QUALIFY row_number() OVER (PARTITION BY indicator ORDER BY count(*) DESC, text) = 1),
kept AS (SELECT indicator, count(*) AS kept_rows, count(value) AS kept_values
  FROM ({WIDE_TO_LONG_TRANSFORM_SQL}) GROUP BY indicator)
SELECT c.indicator, count(*) AS cells, count(*) - count(c.text) AS missing, count_if(lost) AS lost,
  any_value(kept_rows) AS kept_rows, any_value(kept_values) AS kept_values, any_value(top.text) AS top_lost
FROM cells c JOIN kept USING (indicator) LEFT JOIN top USING (indicator) GROUP BY c.indicator"""


def wide_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide extract read with its declared schema, missing values cleaned."""
    return read_wide(spark, table_path(tables_dir, "observations_wide"))


def wide_to_long_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide extract as a deduplicated long table."""
    return wide_to_long(wide_extract(spark, tables_dir))


def _run_full_load(spark: SparkSession, tables_dir: str, user_id: str, source: str,
                   dest: str | None, load_time=None, audit_path: str | None = None):
    run_dir = fresh_dir(spark, "etl")
    dest = dest or f"{run_dir}/indicator_facts"
    audit = AuditLog(spark, audit_path or f"{run_dir}/audit_log")
    result = etl.run_load_chain(spark, table_path(tables_dir, "observations_wide"), dest,
                                user_id, source, ALLOWED_USERS, audit, load_time)
    write_table(result.validation_table(spark), f"{run_dir}/validation")
    return result, run_dir


def etl_full_load(spark: SparkSession, tables_dir: str, user_id: str = DEFAULT_USER,
                  source: str = DEFAULT_SOURCE, dest: str | None = None,
                  load_time: dt.datetime | None = None) -> DataFrame:
    """Run the whole load chain and return the stored table read back. The
    validation report and the audit log are stored in the run's folder."""
    result, _ = _run_full_load(spark, tables_dir, user_id, source, dest, load_time)
    return read_table(spark, result.path)


def authorized_load(spark: SparkSession, tables_dir: str, user_id: str = "admin",
                    source: str = DEFAULT_SOURCE, dest: str | None = None,
                    load_time: dt.datetime | None = None) -> DataFrame:
    """Load the long columns of the stored facts as a batch, for an
    allow-listed user only; return the written table."""
    run_dir = fresh_dir(spark, "authorized-load")
    dest = dest or f"{run_dir}/facts"
    audit = AuditLog(spark, f"{run_dir}/audit_log")
    batch = read_named(spark, tables_dir, "indicator_facts").select(*LONG_COLUMNS)
    etl.load_long(spark, batch, dest, user_id, source, ALLOWED_USERS, audit, load_time)
    return read_table(spark, dest)


def stage_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts after extract, transform and load of one run."""
    result, _ = _run_full_load(spark, tables_dir, DEFAULT_USER, DEFAULT_SOURCE, None)
    return result.stage_table(spark, with_seconds=False)


def stage_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns and seconds per stage of one load run, stored as a table
    beside the load and read back."""
    result, run_dir = _run_full_load(spark, tables_dir, DEFAULT_USER, DEFAULT_SOURCE, None)
    path = f"{run_dir}/stage_metrics"
    write_table(result.stage_table(spark), path)
    return read_table(spark, path)


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell of the wide extract accounted for after reshaping."""
    return quality.load_reconciliation(wide_extract(spark, tables_dir))

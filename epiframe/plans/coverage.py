"""Coverage, lineage, anomaly and preview jobs over the stored fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.operators import coverage as CV
from epiframe.plans.sql_parts import day, key, nan_null
from epiframe.sources.tables import read_named

_PRESENT = "(value IS NOT NULL AND NOT isnan(value))"

DATE_COVERAGE_SQL = f"""SELECT {day('date')} AS date, count(*) AS row_count,
  count(DISTINCT {key('location_key')}) AS locations, count(*) FILTER (WHERE {_PRESENT}) AS filled
FROM indicator_facts GROUP BY 1"""

LOCATION_COVERAGE_SQL = f"""SELECT location_key, min(d) AS first_date, max(d) AS last_date,
  count(DISTINCT d) AS days, count(*) AS row_count, count(*) FILTER (WHERE {_PRESENT}) AS filled
FROM (SELECT {key('location_key')} AS location_key, {day('date')} AS d, value FROM indicator_facts
      WHERE location_key IS NOT NULL) GROUP BY location_key"""

LOAD_HISTORY_SQL = f"""SELECT created_at, user_id, source, count(*) AS row_count,
  count(*) FILTER (WHERE {_PRESENT}) AS filled, min({day('date')}) AS first_date,
  max({day('date')}) AS last_date, count(DISTINCT location_key) AS locations
FROM indicator_facts GROUP BY created_at, user_id, source"""

REPEATED_FACT_KEYS_SQL = f"""SELECT * FROM (
  SELECT {key('location_key')} AS location_key, {day('date')} AS date, indicator,
    count(*) AS copies, count(DISTINCT {nan_null('value')}) AS distinct_values,
    count(DISTINCT created_at) AS loads
  FROM indicator_facts GROUP BY 1, 2, 3) WHERE copies > 1"""

VALUE_ANOMALIES_SQL = f"""WITH f AS (
  SELECT location_key, date, indicator, value, record_id FROM indicator_facts WHERE {_PRESENT}),
q AS (SELECT indicator, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM f GROUP BY indicator)
SELECT * FROM (
  SELECT f.location_key, f.date, f.indicator, f.value, f.record_id, f.value < 0 AS is_negative,
    (f.value < q.q1 - 1.5 * (q.q3 - q.q1) OR f.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS is_outlier
  FROM f JOIN q USING (indicator)) WHERE is_negative OR is_outlier"""

PREVIEW_KEYS = ("location_key", "date", "indicator", "created_at", "record_id")

STAGE_PREVIEW_SQL = """SELECT * FROM indicator_facts ORDER BY location_key NULLS FIRST, date NULLS FIRST,
  indicator NULLS FIRST, created_at NULLS FIRST, record_id NULLS FIRST, latitude NULLS FIRST,
  longitude NULLS FIRST, value NULLS FIRST, updated_at NULLS FIRST, commit_dt NULLS FIRST,
  user_id NULLS FIRST, source NULLS FIRST LIMIT 5"""


def _facts(spark, tables_dir):
    return read_named(spark, tables_dir, "indicator_facts")


def date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, locations and present values per day."""
    return CV.date_coverage(_facts(spark, tables_dir))


def location_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting span and density per location."""
    return CV.location_coverage(_facts(spark, tables_dir))


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per load recorded in the stored table."""
    return CV.load_history(_facts(spark, tables_dir))


def repeated_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts stored more than once across loads."""
    return CV.repeated_fact_keys(_facts(spark, tables_dir))


def value_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative values and values outside the interquartile fences."""
    return CV.value_anomalies(_facts(spark, tables_dir))


def stage_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first rows of the stored table in a stable order."""
    return CV.preview_rows(_facts(spark, tables_dir), PREVIEW_KEYS, n)

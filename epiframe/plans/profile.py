"""Profiling jobs over the stored fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.operators import profile as PR
from epiframe.sources.tables import read_named

NUMERIC_COLUMNS = ("latitude", "longitude", "value", "record_id")
TEXT_COLUMNS = ("location_key", "date", "indicator", "user_id", "source")
TIME_COLUMNS = ("created_at", "updated_at", "commit_dt")


def _numeric_sql(c: str) -> str:
    v = f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
    return f"""SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
  min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
  quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT {v} AS v FROM indicator_facts)"""


DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(_numeric_sql(c) for c in NUMERIC_COLUMNS)


def _text_sql(c: str) -> str:
    return f"""SELECT '{c}' AS column_name,
  (SELECT count({c}) FROM indicator_facts) AS count,
  (SELECT count(DISTINCT {c}) FROM indicator_facts) AS unique_count,
  (SELECT {c} FROM indicator_facts WHERE {c} IS NOT NULL GROUP BY {c}
   ORDER BY count(*) DESC, CAST({c} AS BLOB) LIMIT 1) AS top,
  (SELECT count(*) FROM indicator_facts WHERE {c} IS NOT NULL GROUP BY {c}
   ORDER BY count(*) DESC LIMIT 1) AS freq"""


DESCRIBE_CATEGORICAL_SQL = "\nUNION ALL\n".join(_text_sql(c) for c in TEXT_COLUMNS)


def _time_sql(c: str) -> str:
    m = f"epoch_us({c})"
    return f"""SELECT '{c}' AS column_name, count({c}) AS count,
  make_timestamp(CAST(round(avg(CAST({m} AS HUGEINT))) AS BIGINT)) AS mean,
  min({c})::TIMESTAMP AS min,
  make_timestamp(CAST(round(quantile_cont({m}, 0.25)) AS BIGINT)) AS p25,
  make_timestamp(CAST(round(quantile_cont({m}, 0.5)) AS BIGINT)) AS p50,
  make_timestamp(CAST(round(quantile_cont({m}, 0.75)) AS BIGINT)) AS p75,
  max({c})::TIMESTAMP AS max FROM indicator_facts"""


DESCRIBE_TEMPORAL_SQL = "\nUNION ALL\n".join(_time_sql(c) for c in TIME_COLUMNS)

INDICATOR_STATS_SQL = """SELECT indicator, avg(v) AS mean, coalesce(sum(v), 0) AS sum, count(v) AS count
FROM (SELECT indicator, CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM indicator_facts)
GROUP BY indicator"""


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "indicator_facts")


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric profile of the stored facts."""
    return PR.describe_numeric(_facts(spark, tables_dir), NUMERIC_COLUMNS)


def describe_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text profile of the stored facts (date profiled as text)."""
    return PR.describe_categorical(_facts(spark, tables_dir), TEXT_COLUMNS)


def describe_temporal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timestamp profile of the stored facts."""
    return PR.describe_temporal(_facts(spark, tables_dir), TIME_COLUMNS)


def indicator_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sum and count of present values per indicator."""
    return PR.indicator_stats(_facts(spark, tables_dir))


def summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored column profiled, plus per-indicator statistics."""
    return PR.summary_report(_facts(spark, tables_dir))

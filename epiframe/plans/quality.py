"""Data-quality jobs over the raw wide extract and the stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.operators import quality as Q
from epiframe.plans.sql_parts import day, key
from epiframe.sources.tables import read_named, write_table
from epiframe.sources.wide import WIDE_SCHEMA
from epiframe.sources.workspace import fresh_dir

_DOUBLES = [f.name for f in WIDE_SCHEMA.fields if f.dataType.typeName() == "double"]
_TEXTS = [f.name for f in WIDE_SCHEMA.fields if f.dataType.typeName() == "string"]
_MISSING_ANY = " OR ".join([f"{c} IS NULL" for c in _TEXTS]
                           + [f"({c} IS NULL OR isnan({c}))" for c in _DOUBLES])

NULL_PRESENCE_CHECK_SQL = f"""SELECT coalesce(bool_or({_MISSING_ANY}), false) AS has_nulls,
  count(*) FILTER (WHERE {_MISSING_ANY}) AS rows_with_nulls FROM observations_wide"""

ROWS_WITH_NULLS_SQL = f"SELECT * FROM observations_wide WHERE {_MISSING_ANY}"

DUPLICATE_REPORT_SQL = f"""SELECT location_key, date, occurrences FROM (
  SELECT {', '.join(f.name for f in WIDE_SCHEMA.fields)}, count(*) AS occurrences
  FROM observations_wide GROUP BY ALL)
WHERE occurrences >= 2"""

COORDINATE_RANGE_CHECK_SQL = """SELECT * FROM (
  SELECT location_key, date, latitude, longitude,
    CASE WHEN latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude) THEN 'missing'
         WHEN latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180 THEN 'out_of_range'
         WHEN abs(latitude) = 90 THEN 'polar' END AS problem
  FROM observations_wide) WHERE problem IS NOT NULL"""

_STRIP = "regexp_replace(location_key, '^[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+|[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$', '', 'g')"

QUARANTINE_REASON_SQL = f"""CASE
    WHEN location_key IS NULL OR {_STRIP} = '' THEN 'null_key'
    WHEN {day('date')} IS NULL THEN 'bad_date'
    WHEN (latitude IS NOT NULL AND NOT isnan(latitude) AND (latitude < -90 OR latitude > 90))
      OR (longitude IS NOT NULL AND NOT isnan(longitude) AND (longitude < -180 OR longitude > 180))
      THEN 'bad_coordinates' END"""

WIDE_ROW_QUARANTINE_SQL = f"""SELECT * FROM (
  SELECT *, {QUARANTINE_REASON_SQL} AS reason FROM observations_wide) WHERE reason IS NOT NULL"""

KEY_NORMALIZATION_COLLISIONS_SQL = f"""SELECT normalized_key, spellings, row_count FROM (
  SELECT {key('location_key')} AS normalized_key, count(DISTINCT location_key) AS spellings,
         count(*) AS row_count
  FROM observations_wide WHERE location_key IS NOT NULL GROUP BY 1) WHERE spellings > 1"""

INVALID_DATES_REPORT_SQL = f"""SELECT date AS date_text, count(*) AS row_count
FROM observations_wide WHERE date IS NOT NULL AND {day('date')} IS NULL GROUP BY date"""

MISSINGNESS_REPORT_SQL = """SELECT indicator, count(*) AS row_count,
  count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS missing_count,
  (count(*) FILTER (WHERE value IS NULL OR isnan(value)))::DOUBLE / count(*) AS missing_share
FROM indicator_facts GROUP BY indicator"""

REQUIRED_COLUMNS_CHECK_SQL = """SELECT c AS column_name,
  c IN (SELECT column_name FROM (DESCRIBE observations_wide)) AS present
FROM (VALUES ('location_key'), ('date')) t(c)"""


def _raw_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "observations_wide")


def required_columns_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether location_key and date are present in the wide extract."""
    return Q.required_columns_check(spark, _raw_wide(spark, tables_dir))


def null_presence_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether any wide-extract cell is missing, and how many rows have one."""
    return Q.null_presence(_raw_wide(spark, tables_dir))


def rows_with_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide-extract rows with a missing cell."""
    return Q.rows_with_nulls(_raw_wide(spark, tables_dir))


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly repeated wide-extract rows."""
    return Q.duplicate_report(_raw_wide(spark, tables_dir))


def coordinate_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide-extract rows with missing, out-of-range or polar coordinates."""
    return Q.coordinate_range_check(_raw_wide(spark, tables_dir))


def wide_row_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean wide rows and quarantined rows (with their reason) to two
    tables under `out_dir`; return the quarantine table."""
    out_dir = out_dir or fresh_dir(spark, "quarantine")
    clean, quarantined = Q.split_quarantine(_raw_wide(spark, tables_dir))
    write_table(clean, f"{out_dir}/clean")
    write_table(quarantined, f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine")


def key_normalization_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized location keys with several raw spellings."""
    return Q.key_normalization_collisions(_raw_wide(spark, tables_dir))


def invalid_dates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date texts of the wide extract that are not real days."""
    return Q.invalid_dates(_raw_wide(spark, tables_dir))


def missingness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per indicator in the stored facts."""
    return Q.missingness(read_named(spark, tables_dir, "indicator_facts"))

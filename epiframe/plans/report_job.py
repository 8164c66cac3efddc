"""The report job: the four chart tables written from one enriched scan.

The geo-enriched facts are summed once per day, country and indicator. Only
these totals are kept (memory, spilling to disk), and all four tables are made
from them; a lost block is recomputed. Each report is written as its own table under the output folder.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.defaults import ALLOWED_USERS, DEFAULT_SOURCE, DEFAULT_USER
from epiframe.operators import reports as R
from epiframe.operators.monitoring import AuditLog
from epiframe.operators.quality import split_quarantine
from epiframe.plans.etl import check_access, run_load_chain
from epiframe.plans.load import WIDE_TO_LONG_TRANSFORM_SQL
from epiframe.plans.quality import QUARANTINE_REASON_SQL
from epiframe.plans.reports import (CASES_BY_GENDER_OVER_TIME_SQL, CASES_BY_GENDER_SQL, COUNTRY_HEATMAP_SQL,
                                    VACCINATED_VS_POPULATION_SQL)
from epiframe.sources.tables import read_named, read_table, table_path, write_table
from epiframe.sources.workspace import fresh_dir

REPORTS = ("cases_by_gender", "cases_by_gender_over_time", "country_heatmap",
           "vaccinated_vs_population")
REPORT_SCHEMA = ("report string, indicator string, date date, country string, cumulative_confirmed_female double, "
                 "cumulative_confirmed_male double, value double, population bigint, position int")

_REPORT_SQL = zip(REPORTS, (CASES_BY_GENDER_SQL, CASES_BY_GENDER_OVER_TIME_SQL, COUNTRY_HEATMAP_SQL, VACCINATED_VS_POPULATION_SQL))
EXTRACT_TO_REPORTS_SQL = f"""WITH observations_wide AS (
  SELECT * FROM main.observations_wide WHERE ({QUARANTINE_REASON_SQL}) IS NULL),
indicator_facts AS MATERIALIZED ({WIDE_TO_LONG_TRANSFORM_SQL})
SELECT report, indicator, date, country, cumulative_confirmed_female, cumulative_confirmed_male, value, population, position
FROM ({" UNION ALL BY NAME ".join(f"(SELECT '{name}' AS report, * FROM ({sql}))" for name, sql in _REPORT_SQL)})"""


def build_report_tables(totals: DataFrame, population: DataFrame) -> dict:
    """The four chart tables from the daily totals."""
    return {
        "cases_by_gender": R.cases_by_gender(totals),
        "cases_by_gender_over_time": R.cases_by_gender_over_time(totals),
        "country_heatmap": R.country_heatmap(totals, rows="rows"),
        "vaccinated_vs_population": R.vaccinated_vs_population(totals, population),
    }


def write_reports(spark: SparkSession, facts: DataFrame, cities: DataFrame, population: DataFrame,
                  out_dir: str) -> dict:
    """Write each chart table to `<out_dir>/<report>`; returns their paths."""
    totals = R.daily_totals(R.enriched_facts(facts, cities)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        paths = {}
        for name, df in build_report_tables(totals, population).items():
            paths[name] = f"{out_dir}/{name}"
            write_table(df.coalesce(1), paths[name])
        return paths
    finally:
        totals.unpersist()


def report_charts_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four chart tables and return an index of them: report name,
    row count and path, read back from the written tables."""
    out_dir = out_dir or fresh_dir(spark, "reports")
    paths = write_reports(spark, read_named(spark, tables_dir, "indicator_facts"),
                          read_named(spark, tables_dir, "city_points"),
                          read_named(spark, tables_dir, "country_population"), out_dir)
    parts = [read_table(spark, p).agg(F.lit(n).alias("report"), F.count(F.lit(1)).alias("row_count"),
                                      F.lit(p).alias("path"))
             for n, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_reports(spark: SparkSession, paths: dict) -> DataFrame:
    """The rows of written report tables in one table; columns that a report lacks are NULL."""
    tables = [read_table(spark, path).select(F.lit(name).alias("report"), "*") for name, path in paths.items()]
    empty = spark.createDataFrame([], REPORT_SCHEMA)
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables, empty)


def run_to_reports(spark: SparkSession, extract_path: str, cities: DataFrame, population: DataFrame, out_dir: str,
                   user_id: str = DEFAULT_USER, source: str = DEFAULT_SOURCE, allowed=ALLOWED_USERS) -> dict:
    """From a raw extract to the chart tables, all under `out_dir`; returns the tables' paths.

    Rows with no usable key, date or coordinates go to `quarantine` with their
    reason, the others to `clean`. These replace the stored table `facts`, from which
    `reports` are written. A user who isn't allowed to load changes none of
    them. Every run, denied ones included, adds one entry to `audit`.
    """
    audit = AuditLog(spark, f"{out_dir}/audit")
    check_access(user_id, allowed, audit, "load", source)
    clean, quarantined = split_quarantine(read_table(spark, extract_path))
    write_table(quarantined, f"{out_dir}/quarantine")
    write_table(clean, f"{out_dir}/clean")
    run_load_chain(spark, f"{out_dir}/clean", f"{out_dir}/facts", user_id, source, allowed, audit)
    return write_reports(spark, read_table(spark, f"{out_dir}/facts"), cities, population, f"{out_dir}/reports")


def extract_to_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None, user_id: str = DEFAULT_USER) -> DataFrame:
    """Load the wide extract without its bad rows and return the rows of the four chart tables."""
    return read_reports(spark, run_to_reports(
        spark, table_path(tables_dir, "observations_wide"), read_named(spark, tables_dir, "city_points"),
        read_named(spark, tables_dir, "country_population"), out_dir or fresh_dir(spark, "extract-to-reports"), user_id))

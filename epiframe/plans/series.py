"""Jobs over the daily series of the stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators import series as S
from epiframe.operators.mutations import compact_latest
from epiframe.plans.sql_parts import day, key, nan_null
from epiframe.plans.tables import STORED_FACTS_DEDUP_SQL
from epiframe.sources.tables import read_named

_PRESENT = f"""c AS ({STORED_FACTS_DEDUP_SQL}),
p AS (SELECT location_key, indicator, CAST(date AS DATE) AS date, value FROM c
      WHERE location_key IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL)"""

REPORTING_GAPS_SQL = f"""WITH {_PRESENT}, s AS (SELECT max(CAST(date AS DATE)) AS snapshot FROM c),
g AS (SELECT *, coalesce(lead(date) OVER (PARTITION BY location_key, indicator ORDER BY date), snapshot + 1) - date - 1
        AS gap FROM p, s)
SELECT location_key, indicator, min(date) AS first_date, max(date) AS last_date, sum(gap)::BIGINT AS missing_days,
  max(gap) AS longest_gap, CASE WHEN max(gap) > 0 THEN arg_max(date, (gap, -epoch(date))) + 1 END AS gap_start,
  arg_max(gap, date) AS silent_days FROM g GROUP BY location_key, indicator"""

CLEANED_DAILY_SERIES_SQL = f"""WITH {_PRESENT},
m AS (SELECT *, median(value) OVER w AS m, list(value) OVER w AS near FROM p
      WINDOW w AS (PARTITION BY location_key, indicator ORDER BY date ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING)),
o AS (SELECT location_key, indicator, date, value, lead(date) OVER (PARTITION BY location_key, indicator ORDER BY date)
        AS later, len(near) >= 5 AND abs(value - m)
        > 3 * 1.4826 * list_aggregate(list_transform(near, lambda x: abs(x - m)), 'median') AS spike FROM m),
r AS (SELECT * FROM o WHERE NOT spike),
d AS (SELECT location_key, indicator, date, value AS reported, CASE WHEN spike THEN 'spike' ELSE 'reported' END AS origin
      FROM o UNION ALL
      SELECT location_key, indicator, CAST(unnest(range(date + 1, later, INTERVAL 1 DAY)) AS DATE), NULL, 'missing'
      FROM o WHERE later - date BETWEEN 2 AND 8),
b AS (SELECT d.*, r.date AS d0, r.value AS v0 FROM d ASOF LEFT JOIN r
      ON d.location_key = r.location_key AND d.indicator = r.indicator AND d.date >= r.date),
a AS (SELECT b.*, r.date AS d1, r.value AS v1 FROM b ASOF LEFT JOIN r
      ON b.location_key = r.location_key AND b.indicator = r.indicator AND b.date <= r.date)
SELECT location_key, date, indicator, reported, origin,
  CASE WHEN origin = 'reported' THEN reported ELSE v0 + (v1 - v0) * (date - d0) / (d1 - d0) END AS value FROM a"""

VALUE_REVISION_HISTORY_SQL = f"""WITH s AS (
  SELECT location_key, date, indicator, updated_at AS valid_from, value FROM indicator_facts UNION ALL
  SELECT location_key, date, indicator, changed_at, value FROM fact_changes),
o AS (SELECT {key('location_key')} AS location_key, {day('date')} AS date, indicator, valid_from,
        max({nan_null('value')}) AS value FROM s GROUP BY ALL),
n AS (SELECT *, row_number() OVER w = 1 OR lag(value) OVER w IS DISTINCT FROM value AS fresh FROM o
      WINDOW w AS (PARTITION BY location_key, date, indicator ORDER BY valid_from))
SELECT location_key, date, indicator, valid_from, lead(valid_from) OVER (
  PARTITION BY location_key, date, indicator ORDER BY valid_from) AS valid_to, value FROM n WHERE fresh"""


def _compacted(facts: DataFrame) -> DataFrame:
    """The facts that can be part of a series, each series in one partition."""
    return compact_latest(facts.where(F.col("location_key").isNotNull()), S.SERIES)


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where reporting broke off: each series' longest gap and present silence."""
    facts = read_named(spark, tables_dir, "indicator_facts")
    return S.reporting_gaps(_compacted(facts), S.latest_day(facts))


def cleaned_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's indicators by day, spikes replaced and short gaps filled."""
    return S.cleaned_series(_compacted(read_named(spark, tables_dir, "indicator_facts")))


def value_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value a fact has had, so that reports can be rerun as of an earlier moment."""
    return S.value_revisions(read_named(spark, tables_dir, "indicator_facts"), read_named(spark, tables_dir, "fact_changes"))

"""Approximate profiles, correlations, trends and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators import load_profiles as LP
from epiframe.operators import sketches as SK
from epiframe.operators import trends as TR
from epiframe.operators.mutations import compact_latest
from epiframe.operators.reports import latest_value_per_location
from epiframe.plans import reports as RP
from epiframe.plans.sql_parts import ENRICHED_CTE, day, key, nan_null
from epiframe.plans.tables import STORED_FACTS_DEDUP_SQL
from epiframe.sources.tables import read_named
from epiframe.sources.workspace import fresh_dir

VACCINATION_CASE_CORRELATION_SQL = f"""WITH r AS ({RP.PER_CAPITA_RATES_SQL}),
k AS (SELECT * FROM r WHERE confirmed_per_100k IS NOT NULL AND vaccinated_share IS NOT NULL)
SELECT count(*) AS countries,
  CASE WHEN count(*) >= 2 AND var_pop(confirmed_per_100k) > 0 AND var_pop(vaccinated_share) > 0
       THEN corr(confirmed_per_100k, vaccinated_share) END AS correlation FROM k"""

CASE_TREND_FIT_SQL = f"""WITH {ENRICHED_CTE},
t AS (SELECT country, date, sum(value) AS total, CAST(date - DATE '2023-01-01' AS DOUBLE) AS x
      FROM enriched WHERE value > 0 AND country IS NOT NULL AND date IS NOT NULL
        AND indicator IN ('cumulative_confirmed_female', 'cumulative_confirmed_male')
      GROUP BY country, date)
SELECT country, count(*) AS points,
  CASE WHEN var_pop(x) > 0 THEN covar_pop(x, total) / var_pop(x) END AS slope,
  CASE WHEN var_pop(x) > 0 THEN avg(total) - covar_pop(x, total) / var_pop(x) * avg(x) END AS intercept,
  CASE WHEN var_pop(x) > 0 AND var_pop(total) > 0
       THEN covar_pop(x, total) * covar_pop(x, total) / (var_pop(x) * var_pop(total)) END AS r2
FROM t GROUP BY country"""


ROLLING_NEW_CASES_SQL = f"""WITH f AS (
  SELECT {key('location_key')} AS location_key, {day('date')} AS date, {nan_null('value')} AS value
  FROM indicator_facts WHERE indicator = 'new_confirmed'),
d AS (SELECT location_key, date, max(value) AS value FROM f
      WHERE location_key IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL GROUP BY ALL)
SELECT location_key, date, value,
  avg(value) OVER w AS rolling_mean, count(*) OVER w AS days_in_window
FROM d WINDOW w AS (PARTITION BY location_key ORDER BY date
  RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

POLICY_LAG_CORRELATION_SQL = f"""WITH d AS (SELECT location_key, CAST(date AS DATE) AS day, indicator, value
  FROM ({STORED_FACTS_DEDUP_SQL}) WHERE value IS NOT NULL AND location_key IS NOT NULL AND date IS NOT NULL),
p AS (SELECT location_key, value AS people FROM ({RP.LATEST_VALUE_PER_LOCATION_SQL})
      WHERE indicator = 'population' AND value > 0),
lags AS (SELECT CAST(range AS INTEGER) AS lag_days FROM range(29)),
pairs AS (SELECT lag_days, s.value AS x, c.value / people * 100000 AS y
  FROM lags, d s JOIN d c ON s.location_key = c.location_key AND c.day = s.day + lag_days
    JOIN p ON p.location_key = s.location_key
  WHERE s.indicator = 'stringency_index' AND c.indicator = 'new_confirmed')
SELECT lag_days, count(x) AS pairs, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM lags LEFT JOIN pairs USING (lag_days) GROUP BY lag_days"""


def _facts(spark, tables_dir):
    return read_named(spark, tables_dir, "indicator_facts")


def approx_indicator_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of each indicator's present values."""
    return SK.approx_quantiles(_facts(spark, tables_dir))


def approx_distinct_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct locations per day."""
    return SK.approx_distinct_locations(_facts(spark, tables_dir))


def approx_frequent_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten locations with the most stored rows."""
    return SK.frequent_locations(_facts(spark, tables_dir))


def vaccination_case_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation across countries of cases per 100k and vaccinated share."""
    return TR.rate_correlation(RP.per_capita_rates(spark, tables_dir))


def _fits(spark, tables_dir):
    return TR.trend_fit(TR.daily_country_totals(RP.geo_enriched_facts(spark, tables_dir)))


def case_trend_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Straight-line trend of daily confirmed totals per country."""
    return _fits(spark, tables_dir).drop("last_x")


def case_growth_forecast(spark: SparkSession, tables_dir: str, horizon: int = 7) -> DataFrame:
    """Daily confirmed totals projected per country for the days after its
    last observed day."""
    return TR.forecast(_fits(spark, tables_dir), horizon)


def rolling_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily new confirmed cases per location with a 7-day trailing mean."""
    return TR.rolling_daily_mean(_facts(spark, tables_dir))


def policy_lag_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of how strict measures are with new cases per 100,000
    people, for delays of 0 to 28 days."""
    facts = _facts(spark, tables_dir)
    people = latest_value_per_location(facts.where(F.col("indicator") == "population"))
    compared = facts.where(F.col("indicator").isin("stringency_index", "new_confirmed"))
    return TR.lagged_correlation(compact_latest(compared), people)


GENDER_RISK_RATIO_SQL = f"""WITH l AS ({RP.LATEST_VALUE_PER_LOCATION_SQL}),
p AS (SELECT location_key, max(value) FILTER (WHERE indicator = 'cumulative_confirmed_male') AS m,
        max(value) FILTER (WHERE indicator = 'cumulative_confirmed_female') AS f,
        max(value) FILTER (WHERE indicator = 'population_male') AS pm,
        max(value) FILTER (WHERE indicator = 'population_female') AS pf FROM l GROUP BY location_key)
SELECT split_part(location_key, '_', 1) AS country_code, count(*) AS locations,
  sum(m) / sum(pm) * 100000 AS male_rate, sum(f) / sum(pf) * 100000 AS female_rate,
  sum(m * pf / (pm + pf)) / sum(f * pm / (pm + pf)) AS risk_ratio
FROM p WHERE m > 0 AND f > 0 AND m <= pm AND f <= pf GROUP BY 1"""


def gender_risk_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Men's risk of a confirmed case beside women's, per country."""
    return TR.gender_risk_ratio(latest_value_per_location(read_named(spark, tables_dir, "indicator_facts")))


def load_profile_history(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Approximate profile of the stored facts as of every load, from one stored profile per load."""
    dest = dest or fresh_dir(spark, "load-profiles")
    LP.profile_loads(read_named(spark, tables_dir, "indicator_facts")).write.mode("append").parquet(dest)
    return LP.profile_history(spark.read.parquet(dest))

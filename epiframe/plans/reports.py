"""Report jobs over the stored fact table, the city lookup and population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.defaults import REPORT_INDICATORS
from epiframe.operators import reports as R
from epiframe.operators.matching import closest_names
from epiframe.operators.mutations import upsert
from epiframe.operators.nearest import nearest_city_search
from epiframe.plans.sql_parts import ENRICHED_CTE, day, key, nan_null
from epiframe.sources.tables import read_named

GEO_ENRICHED_FACTS_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"

CASES_BY_GENDER_SQL = f"""WITH {ENRICHED_CTE}
SELECT indicator, sum(value) AS value FROM enriched
WHERE value > 0 AND indicator IN ('cumulative_confirmed_female', 'cumulative_confirmed_male')
GROUP BY indicator"""

CASES_BY_GENDER_OVER_TIME_SQL = f"""WITH {ENRICHED_CTE}
SELECT date,
  sum(value) FILTER (WHERE indicator = 'cumulative_confirmed_female') AS cumulative_confirmed_female,
  sum(value) FILTER (WHERE indicator = 'cumulative_confirmed_male') AS cumulative_confirmed_male
FROM enriched
WHERE value > 0 AND indicator IN ('cumulative_confirmed_female', 'cumulative_confirmed_male')
GROUP BY date"""

_COUNTRY_GENDER_BASE = f"""WITH {ENRICHED_CTE}, base AS (
  SELECT * FROM enriched WHERE value > 0 AND country IS NOT NULL
    AND indicator IN ('cumulative_confirmed_female', 'cumulative_confirmed_male'))"""

COUNTRY_HEATMAP_SQL = f"""{_COUNTRY_GENDER_BASE}, m AS (
  SELECT country,
    coalesce(avg(value) FILTER (WHERE indicator = 'cumulative_confirmed_female'), 0) AS cumulative_confirmed_female,
    coalesce(avg(value) FILTER (WHERE indicator = 'cumulative_confirmed_male'), 0) AS cumulative_confirmed_male
  FROM base GROUP BY country)
SELECT *, CAST(row_number() OVER (ORDER BY cumulative_confirmed_male DESC, country) AS INTEGER) AS position
FROM m"""

CASES_BY_COUNTRY_GENDER_SQL = f"""{_COUNTRY_GENDER_BASE}, m AS (
  SELECT country,
    coalesce(sum(value) FILTER (WHERE indicator = 'cumulative_confirmed_female'), 0) AS cumulative_confirmed_female,
    coalesce(sum(value) FILTER (WHERE indicator = 'cumulative_confirmed_male'), 0) AS cumulative_confirmed_male
  FROM base GROUP BY country)
SELECT *, cumulative_confirmed_female + cumulative_confirmed_male AS total FROM m"""

_VACCINATED_TOTALS = f"""WITH {ENRICHED_CTE}, totals AS (
  SELECT country, sum(value) AS value FROM enriched
  WHERE value > 0 AND country IS NOT NULL AND indicator = 'cumulative_persons_fully_vaccinated'
  GROUP BY country)"""

VACCINATED_VS_POPULATION_SQL = f"""{_VACCINATED_TOTALS}
SELECT t.country, t.value, p.population,
  CAST(row_number() OVER (ORDER BY t.value DESC, t.country) AS INTEGER) AS position
FROM totals t JOIN country_population p ON t.country = p.country"""

REPORT_DISPLAY_LABELS_SQL = f"""{_VACCINATED_TOTALS}, v AS (
  SELECT t.country, t.value, p.population,
    CAST(row_number() OVER (ORDER BY t.value DESC, t.country) AS INTEGER) AS position
  FROM totals t JOIN country_population p ON t.country = p.country)
SELECT country, format('{{:,.0f}}', value) AS value_label,
  format('{{:,.0f}}', population::DOUBLE) AS population_label,
  'Cumulative Persons Fully Vaccinated' AS indicator_label, position
FROM v"""

UNMATCHED_COUNTRIES_REPORT_SQL = f"""{_VACCINATED_TOTALS}
SELECT country, 'no_population' AS side FROM totals
WHERE country NOT IN (SELECT country FROM country_population WHERE country IS NOT NULL)
UNION ALL
SELECT DISTINCT country, 'no_facts' AS side FROM country_population
WHERE country IS NOT NULL AND country NOT IN (SELECT country FROM totals)"""

PER_CAPITA_RATES_SQL = f"""WITH {ENRICHED_CTE}, t AS (
  SELECT country,
    coalesce(sum(value) FILTER (WHERE indicator IN ('cumulative_confirmed_female', 'cumulative_confirmed_male')), 0) AS confirmed,
    coalesce(sum(value) FILTER (WHERE indicator = 'cumulative_persons_fully_vaccinated'), 0) AS vaccinated
  FROM enriched WHERE value > 0 AND country IS NOT NULL GROUP BY country)
SELECT t.country, t.confirmed, t.vaccinated, p.population,
  CASE WHEN p.population <> 0 THEN t.confirmed / p.population * 100000 END AS confirmed_per_100k,
  CASE WHEN p.population <> 0 THEN t.vaccinated / p.population END AS vaccinated_share
FROM t JOIN country_population p ON t.country = p.country"""

LATEST_VALUE_PER_LOCATION_SQL = f"""WITH f AS (
  SELECT {key('location_key')} AS location_key, {day('date')} AS day, indicator,
         {nan_null('value')} AS value
  FROM indicator_facts),
g AS (SELECT * FROM f WHERE value IS NOT NULL AND location_key IS NOT NULL),
d AS (SELECT location_key, indicator, max(day) AS latest_date FROM g GROUP BY ALL)
SELECT g.location_key, g.indicator, d.latest_date, max(g.value) AS value, count(*) AS row_count
FROM g JOIN d ON g.location_key = d.location_key AND g.indicator = d.indicator
  AND g.day IS NOT DISTINCT FROM d.latest_date
GROUP BY g.location_key, g.indicator, d.latest_date"""


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.enriched_facts(read_named(spark, tables_dir, "indicator_facts"),
                            read_named(spark, tables_dir, "city_points"))


def geo_enriched_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located facts of the three report indicators with matching cities."""
    return _enriched(spark, tables_dir)


def cases_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive confirmed cases per gender indicator."""
    return R.cases_by_gender(_enriched(spark, tables_dir))


def cases_by_gender_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive confirmed cases per day and gender indicator."""
    return R.cases_by_gender_over_time(_enriched(spark, tables_dir))


def country_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean positive confirmed cases per matched country and gender."""
    return R.country_heatmap(_enriched(spark, tables_dir))


def cases_by_country_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total positive confirmed cases per matched country and gender."""
    return R.cases_by_country_gender(_enriched(spark, tables_dir))


def vaccinated_vs_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive fully-vaccinated totals per country beside population."""
    return R.vaccinated_vs_population(_enriched(spark, tables_dir),
                                      read_named(spark, tables_dir, "country_population"))


def unmatched_countries_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries the vaccination report drops in its population join."""
    return R.unmatched_countries(_enriched(spark, tables_dir),
                                 read_named(spark, tables_dir, "country_population"))


def per_capita_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per 100,000 people and vaccinated share per country."""
    return R.per_capita_rates(_enriched(spark, tables_dir),
                              read_named(spark, tables_dir, "country_population"))


def report_display_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart labels for the vaccination report."""
    return R.display_labels(vaccinated_vs_population(spark, tables_dir))


GEO_MATCH_RATE_SQL = """WITH pts AS (
  SELECT round(lat, 2) AS lat, round(lng, 2) AS lng, count(*) AS n FROM city_points
  WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY 1, 2),
j AS (SELECT f.latitude IS NOT NULL AND f.longitude IS NOT NULL AS located, coalesce(p.n, 0) AS n
      FROM indicator_facts f LEFT JOIN pts p ON f.latitude = p.lat AND f.longitude = p.lng)
SELECT count(*) FILTER (WHERE located) AS located_rows,
  count(*) FILTER (WHERE located AND n >= 1) AS matched_rows,
  count(*) FILTER (WHERE located AND n >= 2) AS multi_matched_rows,
  count(*) FILTER (WHERE NOT located) AS unlocated_rows FROM j"""

CITY_POINT_COLLISIONS_SQL = """SELECT * FROM (
  SELECT round(lat, 2) AS lat_2, round(lng, 2) AS lng_2, count(*) AS city_count,
    count(DISTINCT country) AS country_count FROM city_points GROUP BY 1, 2) WHERE city_count >= 2"""


def geo_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stored facts find one, several or no city by coordinates."""
    from epiframe.operators.geo import geo_match_rate as rate
    return rate(read_named(spark, tables_dir, "indicator_facts"),
                read_named(spark, tables_dir, "city_points"))


def city_point_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-decimal points shared by several cities."""
    from epiframe.operators.geo import city_point_collisions as collisions
    return collisions(read_named(spark, tables_dir, "city_points"))


NEAREST_CITY_MATCH_SQL = """WITH p AS (
  SELECT DISTINCT latitude, longitude FROM indicator_facts
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
c AS (SELECT city_id, country, lat, lng FROM city_points WHERE lat IS NOT NULL AND lng IS NOT NULL),
d AS (SELECT p.latitude, p.longitude, c.city_id, c.country,
  2 * 6371.0 * asin(sqrt(greatest(0.0, least(1.0,
    pow(sin((radians(c.lat) - radians(p.latitude)) / 2), 2)
    + cos(radians(p.latitude)) * cos(radians(c.lat))
      * pow(sin((radians(c.lng) - radians(p.longitude)) / 2), 2))))) AS km
  FROM p, c),
b AS (SELECT latitude, longitude, arg_min({'id': city_id, 'c': country}, (km, city_id)) AS best,
        min(km) AS km FROM d GROUP BY 1, 2)
SELECT latitude, longitude, CASE WHEN km <= 25 THEN best.id END AS city_id,
  CASE WHEN km <= 25 THEN best.c END AS country, km AS distance_km FROM b"""


def nearest_city_match(spark: SparkSession, tables_dir: str, max_km: float = 25.0) -> DataFrame:
    """Nearest city to each distinct stored coordinate pair."""
    return nearest_city_search(read_named(spark, tables_dir, "indicator_facts"),
                               read_named(spark, tables_dir, "city_points"), max_km)


def latest_value_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last-known value per location and indicator."""
    return R.latest_value_per_location(read_named(spark, tables_dir, "indicator_facts"))


def _country_totals_sql(facts: str, name: str) -> str:
    enriched = ENRICHED_CTE.replace("FROM indicator_facts", f"FROM {facts}")
    return (f"(WITH {enriched} SELECT country, indicator, sum(value) AS {name} FROM enriched "
            "WHERE value > 0 AND country IS NOT NULL GROUP BY country, indicator)")


CORRECTION_IMPACT_REPORT_SQL = f"""WITH winners AS (
  SELECT * FROM fact_changes QUALIFY row_number() OVER (PARTITION BY location_key, date, indicator
    ORDER BY changed_at DESC, value DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) = 1),
corrected AS (
  SELECT coalesce(f.location_key, w.location_key) AS location_key, coalesce(f.date, w.date) AS date,
    coalesce(f.indicator, w.indicator) AS indicator,
    CASE WHEN w.changed_at IS NULL THEN f.latitude ELSE w.latitude END AS latitude,
    CASE WHEN w.changed_at IS NULL THEN f.longitude ELSE w.longitude END AS longitude,
    CASE WHEN w.changed_at IS NULL THEN f.value ELSE w.value END AS value
  FROM indicator_facts f FULL JOIN winners w ON f.location_key IS NOT DISTINCT FROM w.location_key
    AND f.date IS NOT DISTINCT FROM w.date AND f.indicator IS NOT DISTINCT FROM w.indicator)
SELECT country, indicator, coalesce(total_before, 0) AS total_before, coalesce(total_after, 0) AS total_after,
  coalesce(total_after, 0) - coalesce(total_before, 0) AS change
FROM {_country_totals_sql("indicator_facts", "total_before")} b
FULL JOIN {_country_totals_sql("corrected", "total_after")} a USING (country, indicator)"""


def correction_impact_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the correction batch would change each country's totals. Nothing is written."""
    facts, changes = (read_named(spark, tables_dir, n) for n in ("indicator_facts", "fact_changes"))
    cities = read_named(spark, tables_dir, "city_points")
    facts, changes = (t.where(F.col("indicator").isin(*REPORT_INDICATORS)) for t in (facts, changes))  # part of the merge key
    corrected = upsert(facts, changes, next_record_id=0)
    return R.correction_impact(R.enriched_facts(facts, cities), R.enriched_facts(corrected, cities))


def country_name_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closest country with a known population for each country that the vaccination report drops."""
    population = read_named(spark, tables_dir, "country_population")
    dropped = R.unmatched_countries(_enriched(spark, tables_dir), population).where(F.col("side") == "no_population")
    return closest_names(dropped, population)

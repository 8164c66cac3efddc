"""Report tables over the geo-enriched facts: the data behind each chart.

All reports take the output of `enriched_facts` (or any DataFrame with its
columns) and aggregate on the executors; only the small per-country or
per-day results are ever ordered.

Counting rules shared by the reports: only values greater than zero count
(NULL and NaN never do); every fanned-out row of the geo join counts, and
repeated stored rows count again. Cumulative indicators are added across
days and places as they are, which double-counts history; use
`latest_value_per_location` for last-known figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.defaults import FULLY_VACCINATED, GENDER_INDICATORS, REPORT_INDICATORS
from epiframe.functions.dates import parse_day, parse_day_or_fail
from epiframe.functions.labels import indicator_label, thousands_label
from epiframe.functions.numeric import nan_to_null
from epiframe.functions.text import normalize_key
from epiframe.operators.aggregates import (fill_nulls, pivot_mean, pivot_sum, population_inner_join,
                                           sort_by_last_column, sort_desc)
from epiframe.operators.filters import filter_in, filter_not_null, filter_positive
from epiframe.operators.geo import geo_left_join

ENRICHED_COLUMNS = ("location_key", "date", "latitude", "longitude", "indicator", "value",
                    "city_id", "city", "country")


def enriched_facts(facts: DataFrame, cities: DataFrame, indicators=REPORT_INDICATORS,
                   round_facts: bool = False, one_match: bool = False) -> DataFrame:
    """Located facts of the report indicators with every matching city attached.

    Filters run before the join (and reach the Parquet scan); the date is
    parsed only for kept rows and a kept row whose date is not a real day
    fails the job. NaN values become NULL.
    """
    kept = filter_in(filter_not_null(
        facts.select("location_key", "date", "latitude", "longitude", "indicator", "value"),
        "latitude", "longitude"), "indicator", indicators)
    kept = kept.withColumns({"date": parse_day_or_fail(F.col("date")),
                             "value": nan_to_null(F.col("value"))})
    return geo_left_join(kept, cities, ("city_id", "city", "country"),
                         round_facts=round_facts, one_match=one_match).select(*ENRICHED_COLUMNS)


def _positive(df: DataFrame, indicators) -> DataFrame:
    return filter_in(filter_positive(df), "indicator", indicators)


def cases_by_gender(enriched: DataFrame, indicators=GENDER_INDICATORS) -> DataFrame:
    """Sum of positive values per gender indicator, labelled by name."""
    return (_positive(enriched, indicators).groupBy("indicator")
            .agg(F.sum("value").alias("value")))


def cases_by_gender_over_time(enriched: DataFrame, indicators=GENDER_INDICATORS) -> DataFrame:
    """Per day, the sum of positive values of each gender indicator.

    The pivot values are given, so no discovery job runs; a day without rows
    of one indicator keeps NULL in that column.
    """
    return pivot_sum(_positive(enriched, indicators), "date", "indicator", indicators)


def _country_base(enriched: DataFrame, indicators) -> DataFrame:
    return filter_not_null(_positive(enriched, indicators), "country")


def daily_totals(enriched: DataFrame) -> DataFrame:
    """Positive values summed per day, country and indicator, with the number
    of rows behind each sum. The chart reports can be made from these few rows."""
    return (filter_positive(enriched).groupBy("date", "country", "indicator")
            .agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("rows")))


def country_heatmap(enriched: DataFrame, indicators=GENDER_INDICATORS, rows: str | None = None) -> DataFrame:
    """Per matched country, mean positive value per gender indicator (0 when
    absent), ranked by the last indicator in name order (male). For
    `daily_totals`, `rows` names the column with the rows behind each sum."""
    inds = sorted(indicators)
    m = fill_nulls(pivot_mean(_country_base(enriched, inds), "country", "indicator", inds, rows=rows), inds)
    return sort_by_last_column(m, "country")


def cases_by_country_gender(enriched: DataFrame, indicators=GENDER_INDICATORS) -> DataFrame:
    """Per matched country, total positive value per gender indicator and overall."""
    inds = sorted(indicators)
    m = fill_nulls(pivot_sum(_country_base(enriched, inds), "country", "indicator", inds), inds)
    return m.select("country", *inds, sum(F.col(i) for i in inds).alias("total"))


def vaccinated_totals(enriched: DataFrame, indicator: str = FULLY_VACCINATED) -> DataFrame:
    """Per matched country, the sum of positive values of one indicator."""
    return (_country_base(enriched, [indicator]).groupBy("country")
            .agg(F.sum("value").alias("value")))


def vaccinated_vs_population(enriched: DataFrame, population: DataFrame,
                             indicator: str = FULLY_VACCINATED) -> DataFrame:
    """Per country in both the facts and the population table: total
    positive vaccinated value beside population, ranked by the total."""
    joined = population_inner_join(vaccinated_totals(enriched, indicator), population)
    return sort_desc(joined, "value", "country").select("country", "value", "population", "position")


def unmatched_countries(enriched: DataFrame, population: DataFrame,
                        indicator: str = FULLY_VACCINATED) -> DataFrame:
    """Countries on only one side of the vaccination report's population join."""
    base = vaccinated_totals(enriched, indicator).select("country")
    pop = population.select("country").where(F.col("country").isNotNull()).distinct()
    no_pop = base.join(pop, "country", "left_anti").withColumn("side", F.lit("no_population"))
    no_facts = pop.join(base, "country", "left_anti").withColumn("side", F.lit("no_facts"))
    return no_pop.unionByName(no_facts)


def per_capita_rates(enriched: DataFrame, population: DataFrame,
                     case_indicators=GENDER_INDICATORS,
                     vaccinated_indicator: str = FULLY_VACCINATED) -> DataFrame:
    """Confirmed cases per 100,000 people and vaccinated share per country."""
    inds = list(case_indicators) + [vaccinated_indicator]
    is_case = F.col("indicator").isin(*case_indicators)
    totals = (_country_base(enriched, inds).groupBy("country").agg(
        F.coalesce(F.sum(F.when(is_case, F.col("value"))), F.lit(0.0)).alias("confirmed"),
        F.coalesce(F.sum(F.when(F.col("indicator") == vaccinated_indicator, F.col("value"))),
                   F.lit(0.0)).alias("vaccinated")))
    j = population_inner_join(totals, population)
    p = F.when(F.col("population") != 0, F.col("population").cast("double"))
    return j.select("country", "confirmed", "vaccinated", "population",
                    (F.col("confirmed") / p * F.lit(100000.0)).alias("confirmed_per_100k"),
                    (F.col("vaccinated") / p).alias("vaccinated_share"))


def display_labels(vaccinated: DataFrame, indicator: str = FULLY_VACCINATED) -> DataFrame:
    """Chart labels for the vaccination report rows."""
    return vaccinated.select(
        "country",
        thousands_label(F.col("value")).alias("value_label"),
        thousands_label(F.col("population")).alias("population_label"),
        indicator_label(F.lit(indicator)).alias("indicator_label"),
        "position")


def latest_value_per_location(facts: DataFrame) -> DataFrame:
    """Per location and indicator, the greatest value on its latest day.

    Two aggregations: the first reduces rows to one per (location, indicator,
    day) with partial aggregation before its exchange, so a location with a
    large share of the rows is spread over its days; the second picks the
    latest day's struct, whose groups hold at most one row per day.
    """
    f = (facts.select(normalize_key(F.col("location_key")).alias("location_key"),
                      parse_day(F.col("date")).alias("day"), "indicator",
                      nan_to_null(F.col("value")).alias("value"))
         .where(F.col("value").isNotNull() & F.col("location_key").isNotNull()))
    per_day = (f.groupBy("location_key", "indicator", "day")
               .agg(F.max("value").alias("value"), F.count(F.lit(1)).alias("row_count")))
    latest = (per_day.groupBy("location_key", "indicator")
              .agg(F.max(F.struct("day", "value", "row_count")).alias("_l")))
    return latest.select("location_key", "indicator", F.col("_l.day").alias("latest_date"),
                         F.col("_l.value").alias("value"), F.col("_l.row_count").alias("row_count"))


def correction_impact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Totals of positive values per matched country and report indicator in
    two states of the enriched facts, and their difference. A country and
    indicator found in one state only has the total 0 in the other."""
    def totals(enriched: DataFrame, name: str) -> DataFrame:
        return (filter_not_null(filter_positive(enriched), "country").groupBy("country", "indicator")
                .agg(F.sum("value").alias(name)))
    both = totals(before, "total_before").join(totals(after, "total_after"), ["country", "indicator"], "full")
    return (both.fillna(0.0, ["total_before", "total_after"])
            .withColumn("change", F.col("total_after") - F.col("total_before")))

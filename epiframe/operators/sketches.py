"""Approximate profiles for tables too large for exact ones.

All three use bounded-memory aggregates with partial aggregation before the
exchange: quantile sketches (`percentile_approx`), HyperLogLog++ distinct
counts (`approx_count_distinct`), and per-key counts followed by a
distributed top-n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions.dates import parse_day
from epiframe.functions.numeric import nan_to_null
from epiframe.functions.text import normalize_key


def approx_quantiles(facts: DataFrame, qs=(0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """Per indicator: exact count of present values and approximate quantiles
    whose rank error is at most about n / accuracy."""
    v = nan_to_null(F.col("value"))
    f = facts.select("indicator", v.alias("value")).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", list(qs), accuracy)
    out = f.groupBy("indicator").agg(F.count(F.lit(1)).alias("value_count"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in qs]
    return out.select("indicator", "value_count", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_locations(facts: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per day: approximate number of distinct canonical locations."""
    f = facts.select(parse_day(F.col("date")).alias("date"),
                     normalize_key(F.col("location_key")).alias("loc"))
    return f.groupBy("date").agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("loc", lg_k)), F.lit(0)).alias("approx_locations"))


def frequent_locations(facts: DataFrame, n: int = 10) -> DataFrame:
    """The `n` canonical locations with the most rows and their row counts.

    Counts per key are pre-aggregated on the map side (a key holding a third
    of the rows collapses to one partial count per task), then a distributed
    top-n picks the heaviest keys; the counts are exact, well within any
    approximation bound.
    """
    k = normalize_key(F.col("location_key"))
    counts = (facts.select(k.alias("location_key")).where(F.col("location_key").isNotNull())
              .groupBy("location_key").agg(F.count(F.lit(1)).alias("approx_rows")))
    return counts.orderBy(F.desc("approx_rows"), F.asc("location_key")).limit(n)

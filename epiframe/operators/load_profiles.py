"""Approximate profiles of the stored facts, one per load, that merge.

A profile holds an exact count, a quantile sketch (KLL) and a distinct-count
sketch (HyperLogLog) per indicator. A new load is profiled from its own rows;
the state of the table as of any load is the merge of the profiles up to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.numeric import nan_to_null
from epiframe.functions.text import normalize_key

QUANTILE_K = 1600  # a rank is off by about 0.2 % of the values
DISTINCT_LG_K = 14  # a distinct count is off by about 0.8 %


def profile_loads(rows: DataFrame) -> DataFrame:
    """One mergeable profile per load (`created_at`) and indicator among the rows."""
    value = nan_to_null(F.col("value"))
    return rows.groupBy("created_at", "indicator").agg(
        F.count(value).alias("value_count"), F.kll_sketch_agg_double(value, QUANTILE_K).alias("values"),
        F.hll_sketch_agg(normalize_key(F.col("location_key")), DISTINCT_LG_K).alias("locations"))


def profile_history(profiles: DataFrame) -> DataFrame:
    """The table's profile as of every load, for each indicator seen by then.

    Reads the stored profiles alone. An indicator that a load lacks keeps its
    profile from before.
    """
    loads = profiles.select("created_at").distinct()
    first = profiles.groupBy("indicator").agg(F.min("created_at").alias("_first"))
    grid = first.join(F.broadcast(loads), F.col("created_at") >= F.col("_first")).select("created_at", "indicator")
    so_far = Window.partitionBy("indicator").orderBy("created_at").rowsBetween(Window.unboundedPreceding, 0)
    merged = grid.join(profiles, ["created_at", "indicator"], "left").select(
        "created_at", "indicator", F.sum("value_count").over(so_far).alias("value_count"),
        F.kll_merge_agg_double("values", QUANTILE_K).over(so_far).alias("values"),
        F.hll_union_agg("locations").over(so_far).alias("locations"))
    quantiles = [F.when(F.col("value_count") > 0, F.kll_sketch_get_quantile_double("values", F.lit(q))).alias(f"p{q * 100:.0f}")
                 for q in (0.25, 0.5, 0.75)]
    return merged.select("created_at", "indicator", "value_count", *quantiles,
                         F.hll_sketch_estimate("locations").alias("approx_locations"))

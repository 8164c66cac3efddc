"""Attaching places to facts by coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions.numeric import round_half_away
from epiframe.operators.joins import bounded_broadcast


def round_coordinates(cities: DataFrame, lat: str = "lat", lng: str = "lng",
                      scale: int = 2) -> DataFrame:
    """Round lookup coordinates to `scale` decimals, halves away from zero."""
    return cities.withColumns({lat: round_half_away(F.col(lat), scale),
                               lng: round_half_away(F.col(lng), scale)})


def geo_left_join(facts: DataFrame, cities: DataFrame, city_columns=("city_id", "city", "country"),
                  lat: str = "lat", lng: str = "lng", round_facts: bool = False,
                  one_match: bool = False, scale: int = 2) -> DataFrame:
    """Left join facts to every city whose rounded point equals the fact's point.

    Only the city side is rounded unless `round_facts` is set, so a fact with
    more decimals matches nothing. k cities on one rounded point give k rows
    per fact; `one_match` keeps only the smallest city_id per point instead.
    Facts without a match keep NULL city columns. The city lookup is
    broadcast when its size is within the broadcast bound, so the large fact
    side is never shuffled for this join.
    """
    c = round_coordinates(cities.select(lat, lng, *city_columns), lat, lng, scale)
    c = c.where(F.col(lat).isNotNull() & F.col(lng).isNotNull())
    c = c.withColumnsRenamed({lat: "_lat2", lng: "_lng2"})
    if one_match:
        order_col = city_columns[0]
        c = (c.groupBy("_lat2", "_lng2")
             .agg(F.min_by(F.struct(*city_columns), F.col(order_col)).alias("_c"))
             .select("_lat2", "_lng2", *[F.col(f"_c.{n}").alias(n) for n in city_columns]))
    flat, flon = F.col("latitude"), F.col("longitude")
    if round_facts:
        flat, flon = round_half_away(flat, scale), round_half_away(flon, scale)
    f = facts.withColumns({"_flat": flat, "_flon": flon})
    joined = f.join(bounded_broadcast(c),
                    (F.col("_flat") == F.col("_lat2")) & (F.col("_flon") == F.col("_lng2")),
                    "left")
    return joined.drop("_flat", "_flon", "_lat2", "_lng2")


def geo_match_rate(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """How many located facts match a city, how many match several, and how
    many have no coordinates. One aggregate over the facts, with the per-point
    city counts broadcast."""
    pts = (round_coordinates(cities.select("lat", "lng"))
           .where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
           .groupBy("lat", "lng").agg(F.count(F.lit(1)).alias("_n")))
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    j = facts.select("latitude", "longitude").join(
        bounded_broadcast(pts),
        (F.col("latitude") == F.col("lat")) & (F.col("longitude") == F.col("lng")), "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    return j.agg(
        F.count_if(located).alias("located_rows"),
        F.count_if(located & (n >= 1)).alias("matched_rows"),
        F.count_if(located & (n >= 2)).alias("multi_matched_rows"),
        F.count_if(~located).alias("unlocated_rows"),
    )


def city_point_collisions(cities: DataFrame, scale: int = 2) -> DataFrame:
    """Rounded points shared by two or more cities."""
    r = cities.select(round_half_away(F.col("lat"), scale).alias("lat_2"),
                      round_half_away(F.col("lng"), scale).alias("lng_2"), "country")
    return (r.groupBy("lat_2", "lng_2")
            .agg(F.count(F.lit(1)).alias("city_count"),
                 F.count_distinct("country").alias("country_count"))
            .where(F.col("city_count") >= 2))

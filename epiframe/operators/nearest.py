"""Exact nearest-city search without a cross join.

Points and cities are placed on the unit sphere in three dimensions and
grouped into cubes, so the date line and the poles need no special care. The
straight line between two places grows with their great-circle distance, and
the formula holds for coordinates outside the usual ranges as well.

Each point looks only at the cities of its own cube and the 26 around it.
Its best city is final when it is closer than one cube side, as every other
city is farther than that. Points without such a city look again with cubes
of four times the side, until the cubes cover the sphere.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions.geo import EARTH_RADIUS_KM, haversine_km
from epiframe.operators.joins import bounded_broadcast
from epiframe.sources.workspace import shared_root

# Cube sides on the unit sphere; the first is about 64 km, the last covers it.
SIDES = (0.01, 0.04, 0.16, 0.64, 2.0)


def _cube(lat: str, lng: str, side: float) -> list:
    """The three cube numbers of a place given in degrees."""
    phi, lam = F.radians(lat), F.radians(lng)
    return [F.floor(v / side) for v in (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))]


def nearby_pairs(points: DataFrame, cities: DataFrame, side: float) -> DataFrame:
    """Every point with the cities of its cube and the cubes around it; a point
    without any has one row with NULL city columns."""
    x, y, z = _cube("latitude", "longitude", side)
    cx, cy, cz = _cube("lat", "lng", side)
    step = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    around = (cities.withColumns({"_x": cx, "_y": cy, "_z": cz})
              .withColumn("_dx", F.explode(step)).withColumn("_dy", F.explode(step))
              .withColumn("_dz", F.explode(step))
              .select("city_id", "country", "lat", "lng", (F.col("_x") + F.col("_dx")).alias("_x"),
                      (F.col("_y") + F.col("_dy")).alias("_y"), (F.col("_z") + F.col("_dz")).alias("_z")))
    return points.withColumns({"_x": x, "_y": y, "_z": z}).join(bounded_broadcast(around), ["_x", "_y", "_z"], "left")


def nearest_city_search(points: DataFrame, cities: DataFrame, max_km: float = 25.0, sides=SIDES) -> DataFrame:
    """One row per distinct point: the distance to its nearest city, and that
    city (ties: smallest id) unless it is farther than `max_km`. Without any
    city the distance is NULL."""
    shared_root(points.sparkSession)  # checkpoints below go to the shared folder
    left = points.select("latitude", "longitude").dropna().distinct()
    cities = cities.select("city_id", "country", "lat", "lng").dropna(subset=["lat", "lng"])
    km = haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lng"))
    settled = []
    for side in sides:
        city = F.when(F.col("city_id").isNotNull(), F.struct(km.alias("km"), "city_id", "country"))
        best = nearby_pairs(left, cities, side).groupBy("latitude", "longitude").agg(F.min(city).alias("_best"))
        if side == sides[-1]:
            settled.append(best)
            break
        straight = 2 * F.sin(F.col("_best.km") / (2 * EARTH_RADIUS_KM))
        best = best.withColumn("_final", F.coalesce(straight < side * (1 - 1e-9), F.lit(False))).checkpoint()
        settled.append(best.where("_final").drop("_final"))
        left = best.where("not _final").select("latitude", "longitude")
        if left.isEmpty():
            break
    near = F.col("_best.km") <= max_km
    return reduce(DataFrame.unionByName, settled).select(
        "latitude", "longitude", F.when(near, F.col("_best.city_id")).alias("city_id"),
        F.when(near, F.col("_best.country")).alias("country"), F.col("_best.km").alias("distance_km"))

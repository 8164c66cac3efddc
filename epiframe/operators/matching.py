"""Closest known name for names that have no exact partner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions.text import normalize_key

BLOCK_NAMES = 1000


def closest_names(names: DataFrame, known: DataFrame, name: str = "country", payload: str = "population",
                  block_names: int = BLOCK_NAMES) -> DataFrame:
    """For every row of `names`, the known name that takes the fewest edits.

    Edits insert, delete or replace one character; case and surrounding white
    space don't count, accents do. Ties go to the smallest name in binary
    order. The known names are held as arrays of about `block_names`, and each
    name is compared with one array at a time, so no task holds all of them
    and only the best of an array leaves it. Without known names the
    suggestion is NULL.
    """
    known = known.where(F.col(name).isNotNull())
    blocks = 1 + known.count() // block_names
    lists = known.groupBy(F.pmod(F.xxhash64(name), F.lit(blocks)).cast("int").alias("_block")).agg(
        F.collect_list(F.struct(normalize_key(F.col(name)).alias("plain"), F.col(name).alias("name"),
                                F.col(payload).alias("payload"))).alias("_known"))
    asked = names.select(name, normalize_key(F.col(name)).alias("_plain"),
                         F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block"))
    best = F.array_min(F.transform("_known", lambda k: F.struct(
        F.levenshtein(F.col("_plain"), k["plain"]).alias("distance"), k["name"].alias("name"), k["payload"].alias("payload"))))
    found = asked.join(lists, "_block", "left").groupBy(name).agg(F.min(best).alias("_best"))
    return found.select(name, F.col("_best.name").alias("suggestion"), F.col("_best.distance").alias("distance"),
                        F.col("_best.payload").alias(payload))

"""Tamper evidence for the access log: one hash tree per day.

An event's digest covers every one of its fields. The digests of a day,
ordered by event, are hashed in pairs, level by level, until one is left. That
root seals the day: whoever keeps it notices any later change. The lower
levels are stored with it, to tell which events changed.

A tree grows by `BLOCK_LEVELS` levels with each shuffle. The nodes below one
node that many levels up are a fixed number, so a busy day is spread over the
cluster like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators.stamping import numbered
from epiframe.sources.workspace import shared_root

BLOCK_LEVELS = 10
FIELDS = ("event_id", "ts", "user_id", "action", "outcome", "source")
SEAL_SCHEMA = "day date, events bigint, position bigint, event_id bigint, digest binary, level int"


def _digest(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256))


def event_digests(log: DataFrame) -> DataFrame:
    """(day, event_id, digest) of each event; rows that repeat an event_id are one event.

    Times count as microseconds since 1970 and days are those of UTC, so
    the session's time zone has no influence. A NULL differs from any text.
    """
    texts = [F.unix_micros(name) if name == "ts" else F.col(name) for name in FIELDS]
    missing = F.unhex(F.lit("00" * 32))
    event = F.struct(F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int")).alias("day"),
                     _digest(F.concat(*(F.coalesce(_digest(text.cast("string")), missing) for text in texts))).alias("digest"))
    return log.groupBy("event_id").agg(F.min(event).alias("event")).select("event.day", "event_id", "event.digest")


def _paired(digests: Column) -> Column:
    """The next level: neighbours hashed together, a last one without partner as it is."""
    return F.transform(F.sequence(F.lit(1), F.size(digests), F.lit(2)), lambda i: F.when(
        i < F.size(digests), _digest(F.concat(F.get(digests, i - 1), F.get(digests, i)))).otherwise(F.get(digests, i - 1)))


def _height(events: Column) -> Column:
    """Levels above the events of a day's tree."""
    return F.when(events > 1, F.length(F.bin(events - 1))).otherwise(0)


def write_seal(log: DataFrame, path: str) -> None:
    """Write the hash trees of all days of an access log to a new table.

    One row per node: day, events (of the day), level (0 for events), position
    in the level, event_id (events only) and digest.
    """
    spark = log.sparkSession
    shared_root(spark)
    events = numbered(event_digests(log).orderBy("day", "event_id").checkpoint(), 0)
    days = events.groupBy("day").agg(F.min("record_id").alias("first"), F.count("*").alias("events"))
    (events.join(days, "day").select("day", "events", (F.col("record_id") - F.col("first")).alias("position"), "event_id",
                                     "digest", F.lit(0).alias("level")).write.partitionBy("level").parquet(path))

    top = read_seal(spark, path).where("level = 0").agg(F.max(_height(F.col("events")))).first()[0] or 0
    for low in range(0, top, BLOCK_LEVELS):
        nodes = read_seal(spark, path).where((F.col("level") == low) & (_height(F.col("events")) > low))
        blocks = nodes.groupBy("day", "events", F.shiftright("position", BLOCK_LEVELS).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("position", "digest"))).alias("nodes"))
        levels = F.aggregate(F.sequence(F.lit(1), F.lit(BLOCK_LEVELS)), F.array(F.col("nodes.digest")),
                             lambda done, _: F.concat(done, F.array(_paired(F.element_at(done, -1)))))
        above = (blocks.select("day", "events", "block", F.posexplode(levels).alias("up", "digests"))
                 .where((F.col("up") > 0) & (F.col("up") + low <= _height(F.col("events"))))
                 .select("day", "events", "block", "up", F.posexplode("digests").alias("at", "digest")))
        (above.select("day", "events", (F.col("block") * F.pow(F.lit(2), BLOCK_LEVELS - F.col("up")).cast("long") + F.col("at"))
                      .alias("position"), F.lit(None).cast("long").alias("event_id"), "digest", (F.col("up") + low).alias("level"))
         .write.mode("append").partitionBy("level").parquet(path))


def read_seal(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEAL_SCHEMA).parquet(path)


def day_roots(seal: DataFrame) -> DataFrame:
    """(day, events, root): the digest that seals each day, in hexadecimal."""
    return seal.where(F.col("level") == _height(F.col("events"))).select("day", "events", F.lower(F.hex("digest")).alias("root"))


def altered_events(seal: DataFrame, later: DataFrame) -> DataFrame:
    """(event_id, change) of every event "changed", "added" or "removed" between two seals.

    Only days whose roots differ are compared event by event. An event that
    moved to another day counts as changed.
    """
    before, after = day_roots(seal), day_roots(later)
    differing = before.select("day", "root").exceptAll(after.select("day", "root")).unionByName(
        after.select("day", "root").exceptAll(before.select("day", "root"))).select("day").distinct()
    sides = [side.where("level = 0").join(differing, "day", "left_semi").select("event_id", F.col("digest").alias(name))
             for side, name in ((seal, "old"), (later, "new"))]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return sides[0].join(sides[1], "event_id", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "event_id", change.alias("change"))

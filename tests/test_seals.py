import pytest
from pyspark.sql import functions as F

from epiframe.operators import seals
from epiframe.plans import monitoring as P
from epiframe.sources.workspace import fresh_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_day_seals_match_reference_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(P.audit_log_seal(spark, d), d, P.AUDIT_LOG_SEAL_SQL)


@pytest.fixture(scope="module")
def busy_log(spark):
    """Events made up for the test: a day with several blocks of nodes and days with one and two events."""
    seconds = F.when(F.col("id") == 0, 0).when(F.col("id") < 3, 86_400).otherwise(2 * 86_400 + F.col("id"))
    return spark.range(2600).select(
        F.col("id").alias("event_id"), F.timestamp_seconds(seconds).alias("ts"), F.concat(F.lit("u"), F.col("id") % 7).alias("user_id"),
        F.lit("read").alias("action"), F.lit("ok").alias("outcome"), F.when(F.col("id") % 5 > 0, "api").alias("source"))


def _sealed(spark, log):
    path = fresh_dir(spark, "seal-test")
    seals.write_seal(log, path)
    return seals.read_seal(spark, path)


def test_trees_of_many_blocks_match_reference_sql(spark, busy_log, tmp_path):
    busy_log.toPandas().assign(ts=lambda x: x.ts.dt.tz_localize("UTC")).to_parquet(tmp_path / "access_log.parquet", coerce_timestamps="us")
    want = duck(str(tmp_path), P.AUDIT_LOG_SEAL_SQL)
    got = seals.day_roots(_sealed(spark, busy_log)).toPandas()
    assert dict(zip(got.events, got.root)) == dict(zip(want.events, want.root)) and set(got.events) == {1, 2, 2597}


def test_altered_events_are_named(spark, busy_log):
    seal = _sealed(spark, busy_log)
    repeated = busy_log.unionByName(busy_log.where("event_id < 50")).repartition(5)
    assert seals.altered_events(seal, _sealed(spark, repeated)).isEmpty()
    later = busy_log.where("event_id != 1000").withColumn(
        "user_id", F.when(F.col("event_id") == 77, "U0").otherwise(F.col("user_id"))).withColumn(
        "ts", F.when(F.col("event_id") == 1, F.timestamp_seconds(F.lit(0))).otherwise(F.col("ts"))).unionByName(
        busy_log.where("event_id = 5").withColumn("event_id", F.lit(9000).cast("long")))
    changes = {row.event_id: row.change for row in seals.altered_events(seal, _sealed(spark, later)).collect()}
    assert changes == {1000: "removed", 77: "changed", 1: "changed", 9000: "added"}


def test_empty_log_has_no_seals(spark, busy_log):
    assert seals.day_roots(_sealed(spark, busy_log.limit(0))).isEmpty()

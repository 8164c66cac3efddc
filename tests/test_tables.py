import datetime as dt

import pytest
from pyspark.sql import functions as F

from epiframe.operators import mutations as M
from tests.oracle import assert_same


MERGE_SQL = """WITH w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_key, date, indicator
     ORDER BY changed_at DESC, value DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) rn
   FROM fact_changes) WHERE rn = 1)
SELECT f.location_key, f.date,
  CASE WHEN w.changed_at IS NULL THEN f.latitude ELSE w.latitude END AS latitude,
  CASE WHEN w.changed_at IS NULL THEN f.longitude ELSE w.longitude END AS longitude,
  f.indicator,
  CASE WHEN w.changed_at IS NULL THEN f.value ELSE w.value END AS value,
  f.created_at, coalesce(w.changed_at, f.updated_at) AS updated_at, f.commit_dt, f.user_id, f.source
FROM indicator_facts f LEFT JOIN w ON f.location_key IS NOT DISTINCT FROM w.location_key
  AND f.date IS NOT DISTINCT FROM w.date AND f.indicator IS NOT DISTINCT FROM w.indicator
UNION ALL
SELECT location_key, date, latitude, longitude, indicator, value, changed_at, changed_at, changed_at,
  'user_123', 'API' FROM w WHERE NOT EXISTS (SELECT 1 FROM indicator_facts f
  WHERE f.location_key IS NOT DISTINCT FROM w.location_key AND f.date IS NOT DISTINCT FROM w.date
    AND f.indicator IS NOT DISTINCT FROM w.indicator)"""


def test_delete_keeps_null_predicate_rows(spark):
    df = spark.createDataFrame([(1.0,), (-1.0,), (None,), (float("nan"),)], "value double")
    assert M.delete_rows(df, F.col("value") < 0).count() == 3


@pytest.mark.parametrize("bound", [0, 1_000_000])
def test_merge_plans_agree(spark, sf001, bound):
    facts = spark.read.parquet(f"{sf001}/indicator_facts.parquet")
    changes = spark.read.parquet(f"{sf001}/fact_changes.parquet")
    nid = M.next_record_id(facts)
    out = M.upsert(facts, changes, nid, broadcast_max_rows=bound).drop("record_id")
    assert_same(out, sf001, MERGE_SQL)


def test_small_batch_merge_does_not_shuffle_facts(spark, sf001):
    facts = spark.read.parquet(f"{sf001}/indicator_facts.parquet")
    changes = spark.read.parquet(f"{sf001}/fact_changes.parquet")
    plan = M.upsert(facts, changes, 10**9)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan

import datetime as dt
import time

from epiframe.sources.workspace import fresh_dir
from epiframe.streaming import ingest as I

SCHEMA = "event_id long, ts timestamp, user_id string, action string, outcome string, source string"


def _drop(spark, rows, path):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
    time.sleep(1.1)  # distinct file times keep arrival order


def test_a_batch_reads_only_stored_files_with_its_dates(spark, sf0001, monkeypatch):
    wide = spark.read.parquet(f"{sf0001}/observations_wide.parquet")
    table, day = fresh_dir(spark, "ingest-test") + "/facts", wide.where("date like '2023-03-%'").first()["date"]
    first, second = wide.where("location_key < 'M'"), wide.where(f"date = '{day}'")
    I.store_batch(first, 0, table)
    for _ in range(2):  # the second run stands for a retry after a failure
        I.store_batch(second, 1, table)
    stored = I.read_ingested(spark, table)
    expected = I.wide_to_long(first.unionByName(second))
    assert stored.select(*expected.columns).exceptAll(expected).isEmpty() and stored.count() == expected.count()
    ids = stored.select("record_id").toPandas().record_id
    assert sorted(ids) == list(range(len(ids)))

    old = spark.read.schema(I.STORED_SCHEMA).parquet(table)
    rows = I.wide_to_long(second).checkpoint()
    plan = I.not_stored(rows, old)._jdf.queryExecution().executedPlan().toString()
    assert f"EqualTo(date,{day})" in plan or f"In(date, [{day}])" in plan
    monkeypatch.setattr(I, "MOST_LISTED_DATES", 0)
    assert I.not_stored(rows, old).isEmpty()


def test_rows_of_new_places_and_days_are_not_shuffled_to_compare_them(spark, sf0001):
    wide, table = spark.read.parquet(f"{sf0001}/observations_wide.parquet"), fresh_dir(spark, "ingest-test") + "/facts"
    I.store_batch(wide.where("location_key < 'M'"), 0, table)
    rows = I.wide_to_long(wide.where("location_key >= 'M'")).checkpoint()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = I.not_stored(rows, spark.read.schema(I.STORED_SCHEMA).parquet(table))
        assert "SortMergeJoin" not in new._jdf.queryExecution().executedPlan().toString()
        assert new.count() == rows.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from epiframe.operators.monitoring import AuditLog
from epiframe.plans import etl, load as L
from epiframe.sources.workspace import fresh_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_wide_extract_matches_reference_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(L.wide_extract(spark, d), d, L.WIDE_EXTRACT_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_wide_to_long_matches_reference_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(L.wide_to_long_transform(spark, d), d, L.WIDE_TO_LONG_TRANSFORM_SQL)


def test_layouts_agree(spark, sf001):
    from epiframe.operators.reshape import wide_to_long
    w = L.wide_extract(spark, sf001)
    a, b = wide_to_long(w, layout="cells"), wide_to_long(w, layout="ids")
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ids_layout_has_one_exchange(spark, sf001):
    from epiframe.operators.reshape import wide_to_long
    plan = wide_to_long(L.wide_extract(spark, sf001), layout="ids")._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_full_load_stamps_and_counts(spark, sf001):
    t = dt.datetime(2024, 1, 2, 3, 4, 5)
    out = L.etl_full_load(spark, sf001, load_time=t)
    n = duck(sf001, f"SELECT count(*) AS n FROM ({L.WIDE_TO_LONG_TRANSFORM_SQL})").n[0]
    assert out.count() == n
    r = out.agg(F.count_distinct("record_id").alias("ids"), F.count("record_id").alias("nn"),
                F.min("created_at").alias("t0"), F.max("commit_dt").alias("t1"),
                F.count_distinct("user_id", "source").alias("us")).collect()[0]
    assert r.ids == n and r.nn == n and r.t0 == r.t1 == t and r.us == 1
    assert out.where(F.col("created_at") != F.col("updated_at")).count() == 0
    # same rows as the transform
    assert out.select(*L.LONG_COLUMNS).exceptAll(L.wide_to_long_transform(spark, sf001)).count() == 0


def test_overwrite_replaces_previous_contents(spark, sf001):
    dest = fresh_dir(spark, "t") + "/facts"
    L.etl_full_load(spark, sf001, dest=dest)
    first = spark.read.parquet(dest).count()
    L.etl_full_load(spark, sf001, dest=dest)
    assert spark.read.parquet(dest).count() == first


def test_denied_user_writes_nothing_and_is_audited(spark, sf001):
    run = fresh_dir(spark, "deny")
    audit = AuditLog(spark, run + "/audit")
    with pytest.raises(PermissionError):
        etl.run_load_chain(spark, f"{sf001}/observations_wide.parquet", run + "/facts",
                           user_id="Admin", audit=audit)
    assert not os.path.exists(run + "/facts")
    rows = audit.read().collect()
    assert len(rows) == 1 and rows[0].outcome == "denied" and rows[0].user_id == "Admin"


def test_successful_load_is_audited(spark, sf001):
    run = fresh_dir(spark, "ok")
    audit = AuditLog(spark, run + "/audit")
    res = etl.run_load_chain(spark, f"{sf001}/observations_wide.parquet", run + "/facts",
                             user_id="admin", source="API", audit=audit)
    rows = audit.read().collect()
    assert len(rows) == 1 and rows[0].outcome == "ok" and rows[0].row_count == res.stages[2].row_count
    assert res.missing_columns == [] and res.has_nulls
    assert res.rows_with_nulls == res.rows_with_nulls_frame.count()


def test_destination_overlapping_input_is_refused(spark, sf001, tmp_path):
    src = str(tmp_path / "facts")
    spark.read.parquet(f"{sf001}/indicator_facts.parquet").write.parquet(src)
    with pytest.raises(ValueError):
        etl.load_long(spark, spark.read.parquet(src).select(*L.LONG_COLUMNS), src, "admin")
    assert spark.read.parquet(src).count() > 0


def test_modes(spark, sf001):
    src = f"{sf001}/observations_wide.parquet"
    dest = fresh_dir(spark, "modes") + "/facts"
    assert len(etl.run_mode(spark, "extract", src, dest).columns) == 36
    assert len(etl.run_mode(spark, "transform", src, dest).columns) == 6
    wide, long_df = etl.run_mode(spark, "full", src, dest)
    assert spark.read.parquet(dest).count() == long_df.count()
    assert etl.run_mode(spark, "summary", src, dest).count() > 0
    with pytest.raises(ValueError):
        etl.run_mode(spark, "nope", src, dest)


def test_authorized_load_denies_unlisted(spark, sf001):
    with pytest.raises(PermissionError):
        L.authorized_load(spark, sf001, user_id="guest")


def test_authorized_load_keeps_rows(spark, sf001):
    out = L.authorized_load(spark, sf001)
    src = spark.read.parquet(f"{sf001}/indicator_facts.parquet")
    assert out.count() == src.count()
    assert out.select("record_id").distinct().count() == src.count()


def test_stage_shape_matches_reference_sql(spark, sf001):
    assert_same(L.stage_shape(spark, sf001), sf001, L.STAGE_SHAPE_SQL)


def test_stage_metrics_seconds(spark, sf001):
    rows = L.stage_metrics(spark, sf001).collect()
    assert sorted(r.stage for r in rows) == ["extract", "load", "transform"]
    assert all(r.seconds >= 0 for r in rows)


def test_missing_source_names_it(spark, tmp_path):
    from epiframe.sources.wide import read_wide
    missing = str(tmp_path / "no_such_extract")
    with pytest.raises(FileNotFoundError, match="no_such_extract"):
        read_wide(spark, missing)


def test_extract_keeps_rows_and_columns(spark, sf001):
    from pyspark.sql import Observation
    from epiframe.sources.wide import read_wide
    obs = Observation("x")
    df = read_wide(spark, f"{sf001}/observations_wide.parquet", observation=obs)
    n = df.count()
    assert obs.get["rows"] == n == spark.read.parquet(f"{sf001}/observations_wide.parquet").count()
    assert len(df.columns) == 36

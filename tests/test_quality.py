import pytest

from epiframe.operators import quality as Q
from epiframe.plans import quality as P
from tests.oracle import assert_same

QUERIES = [
    ("null_presence_check", P.null_presence_check, P.NULL_PRESENCE_CHECK_SQL),
    ("rows_with_nulls", P.rows_with_nulls, P.ROWS_WITH_NULLS_SQL),
    ("duplicate_report", P.duplicate_report, P.DUPLICATE_REPORT_SQL),
    ("coordinate_range_check", P.coordinate_range_check, P.COORDINATE_RANGE_CHECK_SQL),
    ("wide_row_quarantine", P.wide_row_quarantine, P.WIDE_ROW_QUARANTINE_SQL),
    ("key_normalization_collisions", P.key_normalization_collisions, P.KEY_NORMALIZATION_COLLISIONS_SQL),
    ("invalid_dates_report", P.invalid_dates_report, P.INVALID_DATES_REPORT_SQL),
    ("missingness_report", P.missingness_report, P.MISSINGNESS_REPORT_SQL),
    ("required_columns_check", P.required_columns_check, P.REQUIRED_COLUMNS_CHECK_SQL),
]


@pytest.mark.parametrize("name,job,sql", QUERIES, ids=[q[0] for q in QUERIES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quality_matches_reference_sql(spark, request, which, name, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), d, sql)


def test_quarantine_splits_input(spark, sf001):
    wide = spark.read.parquet(f"{sf001}/observations_wide.parquet")
    clean, bad = Q.split_quarantine(wide)
    assert clean.count() + bad.count() == wide.count()


def test_required_columns_never_fail(spark):
    df = spark.createDataFrame([(1,)], "other int")
    rows = Q.required_columns_check(spark, df).collect()
    assert {(r.column_name, r.present) for r in rows} == {("location_key", False), ("date", False)}


def test_empty_table_has_no_nulls(spark):
    df = spark.createDataFrame([], "a double, b string")
    r = Q.null_presence(df).collect()[0]
    assert r.has_nulls is False and r.rows_with_nulls == 0


def test_nan_is_missing(spark):
    df = spark.createDataFrame([(float("nan"), "x"), (1.0, "y")], "a double, b string")
    assert Q.rows_with_nulls(df).count() == 1

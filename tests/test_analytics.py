import math

import pytest
from pyspark.sql import functions as F

from epiframe.plans import analytics as A
from epiframe.plans import coverage as CV
from epiframe.operators import trends as TR
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_correlation_and_trend_match_reference_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(A.vaccination_case_correlation(spark, d), d, A.VACCINATION_CASE_CORRELATION_SQL, rel=1e-7)
    assert_same(A.case_trend_fit(spark, d), d, A.CASE_TREND_FIT_SQL, rel=1e-6)


def test_approx_quantiles_within_rank_bound(spark, sf001):
    got = {r.indicator: r for r in A.approx_indicator_quantiles(spark, sf001).collect()}
    vals = duck(sf001, "SELECT indicator, value FROM indicator_facts WHERE value IS NOT NULL AND NOT isnan(value)")
    for ind, g in vals.groupby("indicator"):
        xs = sorted(g.value.tolist())
        n = len(xs)
        r = got[ind]
        assert r.value_count == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {r.date: r.locations for r in CV.date_coverage(spark, sf001).collect()}
    for r in A.approx_distinct_locations(spark, sf001).collect():
        assert abs(r.approx_locations - exact[r.date]) <= 0.05 * max(exact[r.date], 1)


def test_frequent_locations(spark, sf001):
    rows = A.approx_frequent_locations(spark, sf001).collect()
    assert len(rows) == 10
    exact = duck(sf001, """SELECT k, count(*) AS n FROM (SELECT lower(trim(location_key)) AS k
        FROM indicator_facts WHERE location_key IS NOT NULL) GROUP BY k ORDER BY n DESC""")
    tenth = exact.n.iloc[9]
    must = set(exact[exact.n > tenth].k)
    assert must <= {r.location_key for r in rows}


def test_trend_fit_edge_cases(spark):
    t = spark.createDataFrame([("a", 1.0, 5.0), ("b", 1.0, 5.0), ("b", 2.0, 5.0), ("c", 1.0, 1.0),
                               ("c", 2.0, 3.0)], "country string, x double, total double")
    got = {r.country: r for r in TR.trend_fit(t).collect()}
    assert got["a"].slope is None and got["a"].r2 is None
    assert got["b"].slope == 0.0 and got["b"].r2 is None
    assert abs(got["c"].slope - 2.0) < 1e-12 and abs(got["c"].intercept + 1.0) < 1e-12
    assert abs(got["c"].r2 - 1.0) < 1e-12


def test_forecast_follows_fit(spark, sf001):
    f = A.case_growth_forecast(spark, sf001)
    assert f.where(F.col("forecast_total") < 0).count() == 0
    assert f.groupBy("country").count().where("count != 7").count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rolling_new_cases_matches_reference_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(A.rolling_new_cases(spark, d), d, A.ROLLING_NEW_CASES_SQL, rel=1e-9)

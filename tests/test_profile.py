import pytest

from epiframe.plans import profile as P
from tests.oracle import assert_same

QUERIES = [
    ("describe_numeric", P.describe_numeric, P.DESCRIBE_NUMERIC_SQL),
    ("describe_categorical", P.describe_categorical, P.DESCRIBE_CATEGORICAL_SQL),
    ("describe_temporal", P.describe_temporal, P.DESCRIBE_TEMPORAL_SQL),
    ("indicator_stats", P.indicator_stats, P.INDICATOR_STATS_SQL),
]


@pytest.mark.parametrize("name,job,sql", QUERIES, ids=[q[0] for q in QUERIES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profile_matches_reference_sql(spark, request, which, name, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), d, sql, rel=1e-7)


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    r = P.PR.describe_numeric(df, ["v"]).collect()[0]
    assert (r.p25, r.p50, r.p75) == (1.75, 2.5, 4.75)


def test_single_value_has_no_std_and_ties_go_to_smallest(spark):
    df = spark.createDataFrame([(5.0, "b"), (None, "a")], "v double, t string")
    r = P.PR.describe_numeric(df, ["v"]).collect()[0]
    assert r["count"] == 1 and r["std"] is None
    c = P.PR.describe_categorical(df, ["t"]).collect()[0]
    assert (c.top, c.freq, c.unique_count) == ("a", 1, 2)


def test_summary_report_covers_every_column(spark, sf001):
    rows = P.summary_report(spark, sf001).collect()
    names = {(r.section, r.column_name) for r in rows}
    assert ("numeric", "value") in names and ("temporal", "created_at") in names
    assert ("categorical", "location_key") in names
    assert any(r.section == "indicator" for r in rows)


def test_exact_quantiles_against_brute_force(spark):
    import random
    from epiframe.operators.quantiles import exact_quantiles
    rnd = random.Random(7)
    rows = [("a", float(rnd.randint(0, 50))) for _ in range(3000)]  # many ties
    rows += [("b", rnd.random()) for _ in range(5000)]
    rows += [("c", 1.0)] * 700 + [("c", 2.0)]
    rows += [("d", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got, _ = exact_quantiles(df, "g", "v", (0.25, 0.5, 0.75), max_bracket=100, grid=64, accuracy=1000)
    for g in "abcd":
        xs = sorted(v for k, v in rows if k == g)
        n = len(xs)
        for q, x in zip((0.25, 0.5, 0.75), got[g]):
            pos = (n - 1) * q
            lo = int(pos)
            hi = min(lo + 1, n - 1)
            want = xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)
            assert abs(x - want) < 1e-12, (g, q, x, want)


def test_exact_quantiles_with_a_small_budget(spark):
    import random
    from epiframe.operators.quantiles import exact_quantiles
    rnd = random.Random(3)
    rows = [(g, rnd.random() * 1000) for g in "xyz" for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double")
    got, _ = exact_quantiles(df, "g", "v", (0.25, 0.5, 0.75), max_bracket=500, max_total=600,
                             grid=32, accuracy=1000)
    for g in "xyz":
        xs = sorted(v for k, v in rows if k == g)
        n = len(xs)
        for q, x in zip((0.25, 0.5, 0.75), got[g]):
            pos = (n - 1) * q
            lo = int(pos)
            want = xs[lo] + (xs[min(lo + 1, n - 1)] - xs[lo]) * (pos - lo)
            assert abs(x - want) < 1e-9


def test_summary_matches_the_separate_profiles(spark, sf001):
    facts = spark.read.parquet(f"{sf001}/indicator_facts.parquet")
    rows = {(r.section, r.column_name): r for r in P.PR.summary_report(facts).collect()}
    for r in P.PR.describe_numeric(facts).collect():
        got = rows[("numeric", r.column_name)]
        assert int(got["count"]) == r["count"]
        for k in ("p25", "p50", "p75", "min", "max"):
            assert (got[k] is None and r[k] is None) or abs(float(got[k]) - r[k]) <= 1e-9 * max(1, abs(r[k]))
    for r in P.PR.describe_temporal(facts).collect():
        got = rows[("temporal", r.column_name)]
        assert int(got["count"]) == r["count"]


def test_infinite_values_and_empty_tables(spark):
    from epiframe.operators import profile as P
    from epiframe.operators.coverage import value_anomalies
    schema = "location_key string, date string, indicator string, value double, record_id long, created_at timestamp"
    facts = spark.createDataFrame([("a", "2023-01-01", "x", v, i, None) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, float("inf")])],
                                  schema)
    assert [row.value for row in value_anomalies(facts).collect()] == [float("inf")]
    row, = P.describe_numeric(facts, ["value"]).collect()
    assert (row.p25, row.p50, row.p75, row.max) == (2.0, 3.0, 4.0, float("inf"))
    empty = facts.limit(0)
    for found in (P.describe_numeric(empty), P.describe_temporal(empty)):
        assert {(row["count"], row.mean, row.min, row.p25, row.max) for row in found.collect()} == {(0, None, None, None, None)}
    assert P.summary_report(empty).where("section != 'indicator'").count() == 6
    assert value_anomalies(empty).collect() == []

import pytest

from epiframe.plans import coverage as CV
from epiframe.plans import monitoring as MO
from epiframe.plans import reports as R
from tests.oracle import assert_same

QUERIES = [
    ("date_coverage", CV.date_coverage, CV.DATE_COVERAGE_SQL),
    ("location_coverage", CV.location_coverage, CV.LOCATION_COVERAGE_SQL),
    ("load_history", CV.load_history, CV.LOAD_HISTORY_SQL),
    ("repeated_fact_keys", CV.repeated_fact_keys, CV.REPEATED_FACT_KEYS_SQL),
    ("value_anomalies", CV.value_anomalies, CV.VALUE_ANOMALIES_SQL),
    ("stage_preview", CV.stage_preview, CV.STAGE_PREVIEW_SQL),
    ("audit_log_report", MO.audit_log_report, MO.AUDIT_LOG_REPORT_SQL),
    ("denied_access_alerts", MO.denied_access_alerts, MO.DENIED_ACCESS_ALERTS_SQL),
    ("geo_match_rate", R.geo_match_rate, R.GEO_MATCH_RATE_SQL),
    ("city_point_collisions", R.city_point_collisions, R.CITY_POINT_COLLISIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", QUERIES, ids=[q[0] for q in QUERIES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), d, sql)


def test_nearest_city_matches_brute_force(spark, sf001):
    assert_same(R.nearest_city_match(spark, sf001), sf001, R.NEAREST_CITY_MATCH_SQL, rel=1e-9)


def test_nearest_city_odd(spark, odd):
    assert_same(R.nearest_city_match(spark, odd), odd, R.NEAREST_CITY_MATCH_SQL, rel=1e-9)


def test_nearest_city_small_cells_and_edges(spark):
    from epiframe.operators.nearest import nearest_city_search
    pts = spark.createDataFrame([(0.0, 0.0), (89.9, 10.0), (95.0, 200.5), (-90.0, 0.0), (10.0, 179.9)],
                                "latitude double, longitude double")
    cities = spark.createDataFrame(
        [(1, "A", 0.1, 0.1), (2, "B", 89.95, -170.0), (3, "C", -45.0, 30.0), (4, "D", 10.0, -179.9)],
        "city_id bigint, country string, lat double, lng double")
    got = {(r.latitude, r.longitude): r for r in nearest_city_search(pts, cities, 25.0, sides=(0.005, 0.5, 2.0)).collect()}
    import math
    def hv(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(max(0.0, min(1.0, x))))
    for (la, lo), r in got.items():
        dists = sorted((hv(la, lo, c[2], c[3]), c[0]) for c in cities.collect())
        assert abs(r.distance_km - dists[0][0]) < 1e-9
        assert r.city_id == (dists[0][1] if dists[0][0] <= 25 else None)
    assert got[(10.0, 179.9)].city_id == 4

import pytest

from epiframe.plans import report_job as J
from epiframe.plans import reports as P
from epiframe.sources.workspace import fresh_dir
from tests.oracle import assert_same


def test_report_job_writes_the_four_tables(spark, sf001):
    idx = {r.report: r for r in J.report_charts_job(spark, sf001).collect()}
    assert set(idx) == set(J.REPORTS)
    for name, sql in [("cases_by_gender", P.CASES_BY_GENDER_SQL),
                      ("cases_by_gender_over_time", P.CASES_BY_GENDER_OVER_TIME_SQL),
                      ("country_heatmap", P.COUNTRY_HEATMAP_SQL),
                      ("vaccinated_vs_population", P.VACCINATED_VS_POPULATION_SQL)]:
        assert_same(spark.read.parquet(idx[name].path), sf001, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_extract_to_reports_matches_reference_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(J.extract_to_reports(spark, d), d, J.EXTRACT_TO_REPORTS_SQL)


def test_a_second_run_repeats_the_reports_and_a_denied_one_changes_nothing(spark, sf0001):
    out = fresh_dir(spark, "runs")
    first = J.extract_to_reports(spark, sf0001, out).collect()
    again = J.extract_to_reports(spark, sf0001, out)
    files = set(again.inputFiles()) | set(spark.read.parquet(f"{out}/facts").inputFiles())
    assert sorted(map(str, again.collect())) == sorted(map(str, first)) and first
    with pytest.raises(PermissionError):
        J.extract_to_reports(spark, sf0001, out, user_id="Admin")
    assert files == set(spark.read.parquet(f"{out}/reports/*").inputFiles()) | set(spark.read.parquet(f"{out}/facts").inputFiles())
    assert sorted(row.outcome for row in spark.read.parquet(f"{out}/audit").collect()) == ["denied", "ok", "ok"]
    assert spark.read.parquet(f"{out}/quarantine").where("reason is null").isEmpty()

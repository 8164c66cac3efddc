import pytest

from epiframe.plans import reports as P
from tests.oracle import assert_same

QUERIES = [
    ("geo_enriched_facts", P.geo_enriched_facts, P.GEO_ENRICHED_FACTS_SQL),
    ("cases_by_gender", P.cases_by_gender, P.CASES_BY_GENDER_SQL),
    ("cases_by_gender_over_time", P.cases_by_gender_over_time, P.CASES_BY_GENDER_OVER_TIME_SQL),
    ("country_heatmap", P.country_heatmap, P.COUNTRY_HEATMAP_SQL),
    ("cases_by_country_gender", P.cases_by_country_gender, P.CASES_BY_COUNTRY_GENDER_SQL),
    ("vaccinated_vs_population", P.vaccinated_vs_population, P.VACCINATED_VS_POPULATION_SQL),
    ("report_display_labels", P.report_display_labels, P.REPORT_DISPLAY_LABELS_SQL),
    ("unmatched_countries_report", P.unmatched_countries_report, P.UNMATCHED_COUNTRIES_REPORT_SQL),
    ("per_capita_rates", P.per_capita_rates, P.PER_CAPITA_RATES_SQL),
    ("latest_value_per_location", P.latest_value_per_location, P.LATEST_VALUE_PER_LOCATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", QUERIES, ids=[q[0] for q in QUERIES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, request, which, name, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), d, sql)

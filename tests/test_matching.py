import pytest

from epiframe.operators.matching import closest_names
from epiframe.plans.reports import country_name_match, unmatched_countries_report
from epiframe.sources.tables import read_named


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, old[j] + 1, old[j - 1] + (x != y)))
    return row[-1]


def closest(name, known):
    distance, match, people = min((edits(name.strip().lower(), k.strip().lower()), k.encode(), p) for k, p in known)
    return name, match.decode(), distance, people


@pytest.mark.parametrize("block_names", [1, 3, 1000])
def test_equals_all_pairs(spark, block_names):
    known = [("Brasil", 1), ("Brazil", 2), ("Côte d'Ivoire", 3), ("Korea", 4), ("korea ", 5), ("Peru", None)]
    names = ["BRAZIL ", "Brasyl", "Cote d'Ivoire", "Corea", "", "日本"]
    found = closest_names(spark.createDataFrame([(n, 1) for n in names], "country string, other int"),
                          spark.createDataFrame(known, "country string, population long"), block_names=block_names)
    assert sorted(map(tuple, found.collect())) == sorted(closest(name, known) for name in names)


def test_without_known_names(spark):
    none = spark.createDataFrame([], "country string, population long")
    assert [tuple(row) for row in closest_names(spark.createDataFrame([("Peru",)], "country string"), none).collect()] == [
        ("Peru", None, None, None)]


def test_every_dropped_country_gets_the_closest_name(spark, sf001):
    dropped = unmatched_countries_report(spark, sf001).where("side = 'no_population'").collect()
    known = [tuple(row) for row in read_named(spark, sf001, "country_population").select("country", "population").collect()]
    assert sorted(map(tuple, country_name_match(spark, sf001).collect())) == sorted(closest(row.country, known) for row in dropped)

import bisect
import math

import pytest

from epiframe.operators.load_profiles import profile_history, profile_loads
from epiframe.plans import analytics as AN
from epiframe.sources.tables import read_named
from epiframe.sources.workspace import fresh_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profiles_are_close_as_of_every_load(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = read_named(spark, tables, "indicator_facts").select("created_at", "indicator", "value", "location_key").collect()
    found = AN.load_profile_history(spark, tables).collect()
    loads = {row.created_at for row in rows}
    assert len(found) == sum(len({row.indicator for row in rows if row.created_at <= load}) for load in loads)
    for profile in found:
        own = [row for row in rows if row.created_at <= profile.created_at and row.indicator == profile.indicator]
        values = sorted(row.value for row in own if row.value is not None and not math.isnan(row.value))
        assert profile.value_count == len(values)
        for q, value in ((0.25, profile.p25), (0.5, profile.p50), (0.75, profile.p75)):
            if not values:
                assert value is None
                continue
            low, high = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
            wanted, room = math.ceil(q * len(values)), 0.01 * len(values)
            assert low <= high and low - room <= wanted <= high + room
        places = len({row.location_key.strip().lower() for row in own if row.location_key is not None})
        assert abs(profile.approx_locations - places) <= 0.05 * places


def test_loads_added_one_by_one_give_the_same_history(spark, sf0001):
    facts, stored = read_named(spark, sf0001, "indicator_facts"), fresh_dir(spark, "profiles-test")
    for load in facts.select("created_at").distinct().collect():
        profile_loads(facts.where(facts.created_at == load.created_at)).write.mode("append").parquet(stored)
    counts = [sorted(profile_history(profiles).select("created_at", "indicator", "value_count").collect())
              for profiles in (spark.read.parquet(stored), profile_loads(facts))]
    assert counts[0] == counts[1]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_gender_risk_ratio(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(AN.gender_risk_ratio(spark, tables), tables, AN.GENDER_RISK_RATIO_SQL, rel=1e-9)

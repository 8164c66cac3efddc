import datetime as dt

import pytest

from epiframe.operators.series import cleaned_series, reporting_gaps
from epiframe.plans import series as S
from tests.oracle import assert_same

QUERIES = [("reporting_gaps", S.reporting_gaps, S.REPORTING_GAPS_SQL),
           ("cleaned_daily_series", S.cleaned_daily_series, S.CLEANED_DAILY_SERIES_SQL),
           ("value_revision_history", S.value_revision_history, S.VALUE_REVISION_HISTORY_SQL)]


@pytest.mark.parametrize("name,job,sql", QUERIES, ids=[q[0] for q in QUERIES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql, rel=1e-9)


def _series(spark, values):
    """Made-up values by day of March, with a last day that has none."""
    rows = [("xa", f"2023-03-{day:02d}", "cases", value) for day, value in values.items()]
    return spark.createDataFrame([*rows, ("xb", "2023-03-31", "cases", None)],
                                 "location_key string, date string, indicator string, value double")


def test_longest_gap_is_the_earliest_or_the_silence(spark):
    row = reporting_gaps(_series(spark, {1: 1.0, 4: 2.0, 5: None, 7: 3.0, 29: 1.0})).collect()[0]
    assert (row.missing_days, row.longest_gap, row.gap_start, row.silent_days) == (27, 21, dt.date(2023, 3, 8), 2)
    row = reporting_gaps(_series(spark, {1: 1.0, 4: 2.0, 7: 3.0, 10: 4.0})).collect()[0]
    assert (row.longest_gap, row.gap_start, row.silent_days) == (21, dt.date(2023, 3, 11), 21)
    row = reporting_gaps(_series(spark, {25: 1.0, 28: 2.0, 31: 3.0})).collect()[0]
    assert (row.longest_gap, row.gap_start, row.silent_days) == (2, dt.date(2023, 3, 26), 0)


def test_spike_is_replaced_and_short_gaps_are_filled(spark):
    values = {day: float(day) for day in range(1, 12)} | {6: 900.0, 15: 15.0, 25: 25.0}
    found = {row.date.day: row for row in cleaned_series(_series(spark, values)).collect()}
    assert (found[6].origin, found[6].reported, found[6].value) == ("spike", 900.0, 6.0)
    assert [(found[day].origin, found[day].value) for day in (12, 13, 14)] == [("missing", float(day)) for day in (12, 13, 14)]
    assert set(range(16, 25)).isdisjoint(found)  # nine days are too long a gap
    assert all(row.value == row.reported for row in found.values() if row.origin == "reported")

"""Physical plan shape of the main jobs: pushed filters, pruned scans,
broadcast lookups and no Python evaluation."""

from epiframe.plans import profile, reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_is_pruned_filtered_and_broadcast(spark, sf001):
    plan = _plan(reports.cases_by_gender(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude), In(indicator" in plan
    assert "ReadSchema: struct<latitude:double,longitude:double,indicator:string,value:double>" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_no_python_evaluation_anywhere(spark, sf001):
    for job in (reports.country_heatmap, reports.vaccinated_vs_population, reports.latest_value_per_location,
                profile.indicator_stats, profile.describe_categorical):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_default_reshape_pre_aggregates_before_its_one_exchange(spark, sf001):
    from epiframe.operators.reshape import wide_to_long
    from epiframe.sources.wide import read_wide
    df = wide_to_long(read_wide(spark, f"{sf001}/observations_wide.parquet"))
    plan = _plan(df)
    assert plan.count("Exchange") == 1
    lines = [ln.strip() for ln in plan.splitlines()]
    below = lines[[i for i, ln in enumerate(lines) if "Exchange" in ln][0] + 1:]
    assert any("HashAggregate" in ln for ln in below)
    assert any("Generate" in ln for ln in below)

"""Jobs that set stored states, runs and days side by side."""

import datetime as dt

import pytest

from epiframe.operators import monitoring as MO
from epiframe.plans import etl, load
from epiframe.sources.workspace import fresh_dir


RUNS = ("run_id long, started_at timestamp, source string, stage string, row_count long, column_count int, "
        "seconds double")


def _run(run_id, day, seconds, source="API"):
    return run_id, dt.datetime(2023, 1, day, 12), source, "load", 10, 12, seconds


def test_previous_run_skips_runs_without_a_time(spark):
    rows = [_run(1, 1, 2.0), _run(2, 1, None), _run(3, 1, 4.0), _run(4, 3, float("nan")), _run(5, 5, 8.0),
            _run(5, 5, 8.0), _run(6, 5, 1.0, "api"), _run(7, 6, 0.0), _run(8, 7, 1.0)]
    got = {r.run_id: (r.previous_seconds, r.ratio)
           for r in MO.compare_with_previous_run(spark.createDataFrame(rows, RUNS)).collect()}
    assert got == {1: (None, None), 2: (2.0, None), 3: (2.0, 2.0), 4: (4.0, None), 5: (4.0, 2.0), 6: (None, None),
                   7: (8.0, 0.0), 8: (0.0, None)}


def test_appending_a_run_again_adds_nothing(spark):
    path = fresh_dir(spark, "history") + "/stages"
    MO.append_stage_metrics(path, spark.createDataFrame([_run(1, 1, 2.0)], RUNS))
    MO.append_stage_metrics(path, spark.createDataFrame([_run(1, 1, 9.0), _run(2, 2, 3.0)], RUNS))
    assert sorted((r.run_id, r.seconds) for r in spark.read.parquet(path).collect()) == [(1, 2.0), (2, 3.0)]


def test_loads_append_their_stages_to_the_history(spark, sf0001):
    run = fresh_dir(spark, "history")
    for _ in range(2):
        etl.run_load_chain(spark, f"{sf0001}/observations_wide.parquet", f"{run}/facts", history_path=f"{run}/stages")
    rows = MO.compare_with_previous_run(spark.read.parquet(f"{run}/stages")).collect()
    assert sorted(r.stage for r in rows) == ["extract", "extract", "load", "load", "transform", "transform"]
    assert sum(r.previous_seconds is not None for r in rows) == 3

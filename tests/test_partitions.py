"""Grouping jobs use more tasks the more rows there are, with the same results."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from epiframe.operators import  partitions
from epiframe.operators.reshape import wide_to_long

COLUMNS = ("location_key string, date string, latitude double, longitude double, indicator string, value double, "
           "created_at timestamp, updated_at timestamp, record_id long")


def _facts(spark):
    pick = random.Random(5)
    rows = []
    for i in range(2000):
        load = dt.datetime(2023, 7, pick.randint(1, 3))
        rows.append((pick.choice([None, "a", " A", "b", "c"]), pick.choice([None, "2023-1-1", "2023-01-01", "2023-02-03", "never"]),
                     1.0, 2.0, pick.choice("xyz"), pick.choice([None, float("nan"), 1.0, 2.0, 3.0]), load, load, i))
    return spark.createDataFrame(rows, COLUMNS)


def test_large_extracts_are_reshaped_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_A_TASK", 100)
    wide = spark.range(200).selectExpr("concat(' K', id) AS location_key", "'2023-01-01' AS date", "1.0D AS latitude", "2.0D AS longitude",
                                       *[f"id * {i} AS m{i}" for i in range(5)]).coalesce(1)
    tasks = wide_to_long(wide.union(wide)).groupBy(F.spark_partition_id()).count().collect()
    assert sum(task["count"] for task in tasks) == 1000 and max(task["count"] for task in tasks) < 400

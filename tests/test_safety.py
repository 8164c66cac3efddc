"""Inputs that used to fail a job, lose data or delete a source. All rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from epiframe.operators import crypto, reshape, sketches, trends
from epiframe.operators.quantiles import exact_quantiles
from epiframe.sources.tables import write_table
from epiframe.sources.workspace import fresh_dir


@pytest.mark.parametrize("values, expected", [(2, [0.0, 0.5, 1.0]), (4, [0.75, 1.5, 2.25])])
def test_quartiles_between_large_ties(spark, values, expected):
    rows = spark.range(200_000).select(F.lit("a").alias("k"), (F.col("id") % values).cast("double").alias("x"))
    found, _ = exact_quantiles(rows, "k", "x", max_bracket=200, max_total=1000)
    assert found["a"] == expected


def test_destination_that_is_the_input_is_refused(spark):
    source = fresh_dir(spark, "own input").removeprefix("file:")
    spark.range(5).write.parquet(source)
    rows = spark.read.parquet(source)
    for name in (source, os.path.relpath(source), f"file:{source}"):
        with pytest.raises(ValueError):
            write_table(rows, name)
    assert spark.read.parquet(source).count() == 5


def test_unknown_keys_fail_instead_of_losing_text(spark):
    keys = spark.createDataFrame([("k1", b"0" * 16, "active")], "key_id string, key binary, status string")
    rows = spark.createDataFrame([(1, "text")], "id long, sensitive_data string")
    encrypted = crypto.encrypt_column(rows, keys, F.lit(True))
    other = keys.withColumn("key_id", F.lit("k2"))
    for lost in (crypto.encrypt_column(rows, keys, F.lit(True), key_id="k9"), crypto.rotate_key(encrypted, other, "k1"),
                 crypto.rotate_key(encrypted, keys, "k1", "k9")):
        with pytest.raises(Exception, match="not in the keyring"):
            lost.collect()


def test_missing_date_column_becomes_null(spark):
    rows = spark.createDataFrame([("a", 1.0, 2.0, 3.0)], "location_key string, latitude double, longitude double, cases double")
    assert [row.date for row in reshape.wide_to_long(rows).collect()] == [None]
    with pytest.raises(ValueError):
        reshape.wide_to_long(rows.drop("latitude"))


def test_null_dates_are_no_points_of_a_trend(spark):
    rows = [("A", f"2023-01-0{day}", "new_confirmed_male", float(day)) for day in (1, 2, 3)] + [("A", None, "new_confirmed_male", 50.0)]
    facts = spark.createDataFrame(rows, "country string, date string, indicator string, value double").withColumn("date", F.to_date("date"))
    fit = trends.trend_fit(trends.daily_country_totals(facts, ["new_confirmed_male"])).first()
    assert (fit.points, round(fit.slope, 9), round(fit.r2, 9)) == (3, 1, 1)


def test_small_days_are_counted_right(spark):
    rows = spark.range(30_000).select(F.date_add(F.lit("2000-01-01"), (F.col("id") % 2000).cast("int")).cast("string").alias("date"),
                                      F.concat(F.lit("loc"), "id").alias("location_key"))
    assert {row.approx_locations for row in sketches.approx_distinct_locations(rows).collect()} == {15}

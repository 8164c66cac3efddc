import datetime as dt

import pytest
from pyspark.sql import functions as F

from epiframe.functions import (coerce_numeric, day_text, thousands_label,
                                indicator_label, is_valid_day_text, normalize_key, null_tokens_to_null,
                                parse_day, parse_day_or_fail)
from epiframe.functions.labels import decimal_label
from epiframe.operators import aggregates as AG
from epiframe.operators import filters as FL
from epiframe.operators.geo import geo_left_join
from epiframe.operators.reshape import unpivot_wide, wide_to_long
from epiframe.operators.reports import cases_by_gender, country_heatmap
from epiframe.operators.stamping import audit_columns
from epiframe.sources.wide import clean_wide


def test_null_tokens_are_exact_and_skip_the_key(spark):
    df = spark.createDataFrame([("NA", "N/A", 'a "q" b', "na")], "location_key string, m string, t string, u string")
    r = clean_wide(df).collect()[0]
    assert r.location_key == "NA" and r.m is None and r.t == 'a "q" b' and r.u == "na"


def test_key_strip_handles_unicode_space(spark):
    df = spark.createDataFrame([("\t XA_01\n ",), (None,), (" Ab　",)], "k string")
    got = [r[0] for r in df.select(normalize_key(F.col("k"))).collect()]
    assert got == ["xa_01", None, "ab"]


@pytest.mark.parametrize("text,want", [
    (" 2 ", 2.0), ("1e3", 1000.0), (".5", 0.5), ("5.", 5.0), ("+1.2E+01", 12.0), ("-inf", float("-inf")),
    ("Infinity", float("inf")), ("abc", None), ("1d", None), ("1,000", None), ("1_000", None),
    ("0x1p3", None), ("", None), (None, None), ("nan", None)])
def test_numeric_coercion(spark, text, want):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(coerce_numeric(F.col("s"), df.schema["s"].dataType).alias("v")).collect()[0].v
    assert got == want


def test_nan_is_never_positive_nor_summed(spark):
    from epiframe.functions.numeric import nan_to_null
    df = spark.createDataFrame([(1.0,), (float("nan"),)], "value double")
    assert FL.filter_positive(df).count() == 1
    r = df.select(nan_to_null(F.col("value")).alias("v")).agg(F.sum("v"), F.count("v")).collect()[0]
    assert tuple(r) == (1.0, 1)


def test_unpivot_keeps_missing_cells_and_needs_ids(spark):
    df = spark.createDataFrame([("k", "2020-01-01", 1.0, 2.0, 3.0, "x", None),
                                ("j", "2020-01-02", 1.0, 2.0, None, "5", 7.0)],
                               "location_key string, date string, latitude double, longitude double, "
                               "a double, b string, c double")
    long = unpivot_wide(df)
    assert long.count() == 6
    assert long.where(F.col("value").isNull()).count() == 3
    with pytest.raises(ValueError):
        wide_to_long(df.drop("latitude"))


def test_dedup_after_coercion(spark):
    df = spark.createDataFrame([("K", "d", 1.0, 1.0, "x"), (" k", "d", 1.0, 1.0, "y"),
                                ("k", "d", 1.0, 1.0, "1"), ("k", "d", 1.0, 1.0, "2")],
                               "location_key string, date string, latitude double, longitude double, m string")
    rows = wide_to_long(df).collect()
    assert sorted((r.value is None, r.value) for r in rows) == [(False, 1.0), (False, 2.0), (True, None)]


def test_audit_stamps_equal_and_ids_unique(spark):
    df = spark.range(1000).selectExpr("cast(id as string) as location_key", "'d' as date",
                                      "1.0 as latitude", "1.0 as longitude", "'i' as indicator",
                                      "cast(id as double) as value").repartition(7)
    out = audit_columns(df, "admin", "API")
    r = out.agg(F.count_distinct("record_id"), F.count_distinct("created_at", "updated_at", "commit_dt"),
                F.min(F.col("created_at") == F.col("commit_dt"))).collect()[0]
    assert r[0] == 1000 and r[1] == 1 and r[2] is True


def test_geo_join_only_rounds_cities(spark):
    facts = spark.createDataFrame([(10.25, 5.0), (10.254, 5.0)], "latitude double, longitude double")
    one = spark.createDataFrame([(1, "c1", "X", 10.254, 5.0)], "city_id bigint, city string, country string, lat double, lng double")
    got = {r.latitude: r.city_id for r in geo_left_join(facts, one).collect()}
    assert got == {10.25: 1, 10.254: None}
    two = one.unionByName(spark.createDataFrame([(2, "c2", "Y", 10.251, 5.0)], one.schema))
    assert geo_left_join(facts, two).where(F.col("latitude") == 10.25).count() == 2
    assert geo_left_join(facts, two, one_match=True).where(F.col("latitude") == 10.25).count() == 1


def test_dates_padding_optional_and_strict(spark):
    df = spark.createDataFrame([("2020-01-05",), ("2020-1-5",), ("2020-02-30",), ("30/06/2023",), ("",), (None,)], "d string")
    got = [r[0] for r in df.select(parse_day(F.col("d"))).collect()]
    assert got[:2] == [dt.date(2020, 1, 5)] * 2 and got[2:] == [None] * 4
    assert [r[0] for r in df.select(is_valid_day_text(F.col("d"))).collect()] == [True, True, False, False, False, None]
    assert df.limit(2).select(day_text(F.col("d"))).distinct().collect()[0][0] == "2020-01-05"
    with pytest.raises(Exception):
        df.select(parse_day_or_fail(F.col("d"))).collect()


def _enriched(spark, rows):
    return spark.createDataFrame(rows, "indicator string, value double, country string, date date")


def test_grouping_rules(spark):
    e = _enriched(spark, [("cumulative_confirmed_female", 10.0, None, None),
                          ("cumulative_confirmed_male", 20.0, "B", None),
                          ("cumulative_confirmed_male", 20.0, "A", None),
                          ("cumulative_confirmed_female", None, "A", None)])
    got = {r.indicator: r.value for r in cases_by_gender(e).collect()}
    assert got == {"cumulative_confirmed_female": 10.0, "cumulative_confirmed_male": 40.0}
    heat = {r.country: r for r in country_heatmap(e).collect()}
    assert set(heat) == {"A", "B"}
    assert heat["A"].cumulative_confirmed_female == 0.0
    assert sorted(r.position for r in heat.values()) == [1, 2] and heat["A"].position == 1
    s = AG.sum_by_key(spark.createDataFrame([("a", None), (None, 1.0)], "k string, value double"), "k")
    assert [tuple(r) for r in s.collect()] == [("a", 0.0)]


def test_filters_not_in_keeps_null(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "i string")
    assert sorted(str(r.i) for r in FL.filter_not_in(df, "i", ["a"]).collect()) == ["None", "b"]
    assert FL.filter_equals(df, "i", "a").count() == 1


def test_labels(spark):
    df = spark.createDataFrame([(1234567.5, 2.5, 0.25)], "a double, b double, c double")
    r = df.select(thousands_label(F.col("a")), decimal_label(F.col("b"), 0), decimal_label(F.col("c"), 1),
                  indicator_label(F.lit("cumulative_confirmed_male"))).collect()[0]
    assert tuple(r) == ("1,234,568", "2", "0.2", "Cumulative Confirmed Male")


def test_null_tokens_function(spark):
    df = spark.createDataFrame([("#N/A",), ("ok",)], "s string")
    assert [r[0] for r in df.select(null_tokens_to_null(F.col("s"))).collect()] == [None, "ok"]

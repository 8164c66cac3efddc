"""Validation and data-quality checks. All return DataFrames (never print),
and none fails on bad data: they report it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.defaults import REQUIRED_COLUMNS
from epiframe.functions.dates import parse_day
from epiframe.functions.numeric import coerce_numeric, is_missing
from epiframe.functions.text import normalize_key, strip_unicode
from epiframe.operators.reshape import measure_columns, wide_to_long


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def cell_missing(df: DataFrame) -> list[Column]:
    """Per column: True when the cell is NULL (or NaN for floating point)."""
    out = []
    for f in df.schema.fields:
        c = _q(f.name)
        out.append(is_missing(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType))
                   else c.isNull())
    return out


def row_has_missing(df: DataFrame) -> Column:
    """True when any cell of the row is missing; one flat array test, so the
    expression stays shallow for extracts with hundreds of columns."""
    return F.array_contains(F.array(*cell_missing(df)), True)


def required_columns_check(spark: SparkSession, df: DataFrame,
                           required=REQUIRED_COLUMNS) -> DataFrame:
    """One row per required column with whether it is present (case-sensitive)."""
    names = set(df.columns)
    schema = T.StructType([T.StructField("column_name", T.StringType(), False),
                           T.StructField("present", T.BooleanType(), False)])
    return spark.createDataFrame([(c, c in names) for c in required], schema)


def null_presence(df: DataFrame) -> DataFrame:
    """One row: whether any cell is missing, and how many rows have one."""
    m = row_has_missing(df)
    return df.agg(F.coalesce(F.bool_or(m), F.lit(False)).alias("has_nulls"),
                  F.count_if(m).alias("rows_with_nulls"))


def rows_with_nulls(df: DataFrame) -> DataFrame:
    """Rows with at least one missing cell, unchanged."""
    return df.where(row_has_missing(df))


def duplicate_report(df: DataFrame, show=("location_key", "date")) -> DataFrame:
    """Groups of rows equal in every column (NULL equals NULL, NaN equals NaN)
    that occur at least twice."""
    return (df.groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") >= 2).select(*show, "occurrences"))


def table_shape(df: DataFrame, stage: str) -> DataFrame:
    """Row and column count of a stage."""
    return df.agg(F.lit(stage).alias("stage"), F.count(F.lit(1)).alias("row_count"),
                  F.lit(len(df.columns)).cast("int").alias("column_count"))


def _present(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def coordinate_problem(lat: Column, lon: Column) -> Column:
    """missing, out_of_range, polar or NULL (no problem), in that order."""
    out_lat = (lat < -90) | (lat > 90)
    out_lon = (lon < -180) | (lon > 180)
    return (F.when(~_present(lat) | ~_present(lon), "missing")
            .when(out_lat | out_lon, "out_of_range")
            .when(F.abs(lat) == 90, "polar"))


def coordinate_range_check(df: DataFrame) -> DataFrame:
    """Rows whose coordinates are missing, out of range or at a pole."""
    p = coordinate_problem(F.col("latitude"), F.col("longitude"))
    return (df.select("location_key", "date", "latitude", "longitude", p.alias("problem"))
            .where(F.col("problem").isNotNull()))


def quarantine_reason(df: DataFrame) -> Column:
    """First failing check: null_key, bad_date, bad_coordinates; NULL when clean."""
    key = F.col("location_key")
    lat, lon = F.col("latitude"), F.col("longitude")
    bad_lat = _present(lat) & ((lat < -90) | (lat > 90))
    bad_lon = _present(lon) & ((lon < -180) | (lon > 180))
    return (F.when(key.isNull() | (strip_unicode(key) == ""), "null_key")
            .when(parse_day(F.col("date")).isNull(), "bad_date")
            .when(bad_lat | bad_lon, "bad_coordinates"))


def split_quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with a `reason` column)."""
    tagged = df.withColumn("reason", quarantine_reason(df))
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return clean, quarantined


def key_normalization_collisions(df: DataFrame, key: str = "location_key") -> DataFrame:
    """Normalized keys that several raw spellings collapse into."""
    k = F.col(key)
    return (df.where(k.isNotNull()).select(k.alias("raw"), normalize_key(k).alias("normalized_key"))
            .groupBy("normalized_key")
            .agg(F.count_distinct("raw").alias("spellings"), F.count(F.lit(1)).alias("row_count"))
            .where(F.col("spellings") > 1))


def invalid_dates(df: DataFrame, col: str = "date") -> DataFrame:
    """Distinct non-NULL date texts that are not real days, with their row counts."""
    d = F.col(col)
    return (df.where(d.isNotNull() & parse_day(d).isNull()).groupBy(d.alias("date_text"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def missingness(facts: DataFrame) -> DataFrame:
    """Per indicator: rows, rows with a missing value (NULL or NaN), their share."""
    m = is_missing(F.col("value"))
    return (facts.groupBy("indicator")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(m).alias("missing_count"))
            .withColumn("missing_share", F.col("missing_count") / F.col("row_count")))


def load_reconciliation(wide: DataFrame) -> DataFrame:
    """What becomes of each measure's cells when the extract is reshaped.

    One row per measure: `cells`, those `missing` as read, those `lost` because
    their text is no number, the most frequent lost text as read (ties: the
    smallest), and the rows and values kept after repeats are removed. Lost
    texts are counted before the measures are, so no task sees all the cells
    of one measure.
    """
    types = {f.name: f.dataType for f in wide.schema.fields}
    measures = measure_columns(wide)
    cells = []
    for m in measures:
        c = F.col(f"`{m}`")
        cells += [F.lit(m), c.isNull(), F.when(coerce_numeric(c, types[m]).isNull(), c.cast("string"))]
    texts = (wide.select(F.stack(F.lit(len(measures)), *cells).alias("indicator", "gone", "text"))
             .groupBy("indicator", "text").agg(F.count(F.lit(1)).alias("n"), F.count_if("gone").alias("missing")))
    is_lost = F.col("text").isNotNull()
    read = texts.groupBy("indicator").agg(
        F.sum("n").alias("cells"), F.sum("missing").alias("missing"),
        F.sum(F.when(is_lost, F.col("n")).otherwise(0)).alias("lost"),
        F.min(F.when(is_lost, F.struct((-F.col("n")).alias("n"), "text"))).alias("top"))
    kept = wide_to_long(wide).groupBy("indicator").agg(F.count(F.lit(1)).alias("kept_rows"),
                                                       F.count("value").alias("kept_values"))
    names = wide.sparkSession.createDataFrame([(m,) for m in measures], "indicator string")
    counts = ["cells", "missing", "lost", "kept_rows", "kept_values"]
    return (names.join(read, "indicator", "left").join(kept, "indicator", "left").fillna(0, counts)
            .select("indicator", *counts, F.col("top.text").alias("top_lost")))

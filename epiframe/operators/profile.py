"""Column profiles of a table, computed on the executors.

Every profile unpivots the profiled columns into (column_name, value) so one
grouped aggregation covers all columns, with partial aggregation before the
exchange. Quantiles are exact, linearly interpolated between order
statistics at position (n - 1) * q, found by distributed selection in
bounded memory (`operators.quantiles`). The result tables hold one row per
profiled column and are assembled from those small aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.functions.numeric import nan_to_null
from epiframe.operators.quantiles import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)


def _stack(df: DataFrame, columns, value_expr) -> DataFrame:
    cells = [F.struct(F.lit(c).alias("column_name"), value_expr(F.col(f"`{c}`")).alias("v"))
             for c in columns]
    return df.select(F.inline(F.array(*cells)))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def timestamp_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))]


NUMERIC_PROFILE_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType(), False), T.StructField("count", T.LongType(), False),
    T.StructField("mean", T.DoubleType(), True), T.StructField("std", T.DoubleType(), True),
    T.StructField("min", T.DoubleType(), True), T.StructField("p25", T.DoubleType(), True),
    T.StructField("p50", T.DoubleType(), True), T.StructField("p75", T.DoubleType(), True),
    T.StructField("max", T.DoubleType(), True)])


def _profiled(long: DataFrame, columns, extra_aggs: dict):
    """Exact quartiles and other aggregates of every column, also of those without a row."""
    qs, stats = exact_quantiles(long, "column_name", "v", QUARTILES, extra_aggs=extra_aggs)
    nothing = dict.fromkeys(extra_aggs) | {"count": 0}
    return ({c: qs.get(c, [None] * len(QUARTILES)) for c in columns}, {c: stats.get(c, nothing) for c in columns})


def describe_numeric(df: DataFrame, columns=None) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per numeric
    column, over present values (NULL and NaN are missing)."""
    columns = list(columns) if columns is not None else numeric_columns(df)
    long = _stack(df, columns, lambda c: nan_to_null(c.cast("double")))
    qs, stats = _profiled(long, columns, {
        "count": F.count("v"), "mean": F.avg("v"), "std": F.stddev_samp("v"),
        "min": F.min("v"), "max": F.max("v")})
    rows = [(c, stats[c]["count"], stats[c]["mean"], stats[c]["std"], stats[c]["min"], *qs[c],
             stats[c]["max"]) for c in columns]
    return df.sparkSession.createDataFrame(rows, NUMERIC_PROFILE_SCHEMA)


def describe_categorical(df: DataFrame, columns=None) -> DataFrame:
    """count, distinct count, most frequent value (ties to the smallest in
    binary order) and its frequency per text column.

    Two aggregations: value counts per (column, value), pre-aggregated before
    their exchange, then one small group per column.
    """
    columns = list(columns) if columns is not None else text_columns(df)
    long = _stack(df, columns, lambda c: c.cast("string"))
    counts = (long.where(F.col("v").isNotNull()).groupBy("column_name", "v")
              .agg(F.count(F.lit(1)).alias("n")))
    prof = counts.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique_count"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("v").alias("v"))).alias("_top"))
    names = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name")) for c in columns]))
    all_cols = df.sparkSession.range(1).select(names)
    return (all_cols.join(prof, "column_name", "left")
            .select("column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                    F.coalesce(F.col("unique_count"), F.lit(0)).cast("long").alias("unique_count"),
                    F.col("_top.v").alias("top"), (-F.col("_top.neg")).cast("long").alias("freq")))


TEMPORAL_PROFILE_SCHEMA = T.StructType(
    [T.StructField("column_name", T.StringType(), False), T.StructField("count", T.LongType(), False)]
    + [T.StructField(n, T.TimestampType(), True) for n in ("mean", "min", "p25", "p50", "p75", "max")])


def describe_temporal(df: DataFrame, columns=None) -> DataFrame:
    """count, mean, min, exact quartiles and max per timestamp column.

    Timestamps are aggregated as microseconds since the epoch; the mean is an
    exact decimal sum divided by the count, so it is exact to a microsecond.
    """
    import datetime as dt
    columns = list(columns) if columns is not None else timestamp_columns(df)
    long = _stack(df, columns, lambda c: F.unix_micros(c.cast("timestamp")))
    qs, stats = _profiled(long, columns, {
        "count": F.count("v"), "sum": F.sum(F.col("v").cast("decimal(38,0)")),
        "min": F.min("v"), "max": F.max("v")})
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

    def ts(micros):
        if micros is None:
            return None
        return epoch + dt.timedelta(microseconds=int(round(micros)))

    rows = []
    for c in columns:
        r = stats[c]
        mean = None if not r["count"] else ts((r["sum"] / r["count"]).to_integral_value())
        rows.append((c, r["count"], mean, ts(r["min"]), *[ts(x) for x in qs[c]], ts(r["max"])))
    return df.sparkSession.createDataFrame(rows, TEMPORAL_PROFILE_SCHEMA)


def indicator_stats(facts: DataFrame, key: str = "indicator", value: str = "value") -> DataFrame:
    """Per indicator: mean (NULL if none), sum (0 if none) and count of
    present values; NaN counts as missing."""
    v = nan_to_null(F.col(value))
    return facts.groupBy(key).agg(F.avg(v).alias("mean"),
                                  F.coalesce(F.sum(v), F.lit(0.0)).alias("sum"),
                                  F.count(v).alias("count"))


def _numeric_and_temporal(df: DataFrame, num_cols, time_cols):
    """Both profiles from one stack of all their columns (timestamps as
    microseconds), so the exact quartiles cost two passes in total."""
    import datetime as dt
    cells = ([F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(f"`{c}`").cast("double")).alias("v"))
              for c in num_cols]
             + [F.struct(F.lit(c).alias("column_name"),
                         F.unix_micros(F.col(f"`{c}`").cast("timestamp")).cast("double").alias("v"))
                for c in time_cols])
    long = df.select(F.inline(F.array(*cells)))
    qs, st = _profiled(long, [*num_cols, *time_cols], {
        "count": F.count("v"), "mean": F.avg("v"), "std": F.stddev_samp("v"),
        # exact decimal sums only for timestamps (microseconds are integers)
        "sum": F.sum(F.when(F.col("g").isin(*time_cols) if time_cols else F.lit(False),
                            F.col("v").cast("decimal(38,0)"))),
        "min": F.min("v"), "max": F.max("v")})
    spark = df.sparkSession
    num = spark.createDataFrame(
        [(c, st[c]["count"], st[c]["mean"], st[c]["std"], st[c]["min"], *qs[c], st[c]["max"])
         for c in num_cols], NUMERIC_PROFILE_SCHEMA)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

    def ts(micros):
        return None if micros is None else epoch + dt.timedelta(microseconds=int(round(micros)))

    rows = []
    for c in time_cols:
        r = st[c]
        mean = None if not r["count"] else ts((r["sum"] / r["count"]).to_integral_value())
        rows.append((c, r["count"], mean, ts(r["min"]), *[ts(x) for x in qs[c]], ts(r["max"])))
    return num, spark.createDataFrame(rows, TEMPORAL_PROFILE_SCHEMA)


def summary_report(facts: DataFrame) -> DataFrame:
    """Profile of every stored column plus per-indicator statistics, as one
    table. Statistic cells are text, as their types differ by column kind;
    `section` is `numeric`, `categorical`, `temporal` or `indicator`."""
    s = F.col

    def text(c):
        return s(c).cast("string")

    num, tmp = _numeric_and_temporal(facts, numeric_columns(facts), timestamp_columns(facts))
    cat = describe_categorical(facts)
    ind = indicator_stats(facts)
    stat_cols = ["count", "unique_count", "top", "freq", "mean", "std", "min", "p25", "p50",
                 "p75", "max", "sum"]

    def shape(df, section, name_col="column_name"):
        present = set(df.columns)
        return df.select(F.lit(section).alias("section"), s(name_col).alias("column_name"),
                         *[(text(c) if c in present else F.lit(None).cast("string")).alias(c)
                           for c in stat_cols])

    return (shape(num, "numeric").unionByName(shape(cat, "categorical"))
            .unionByName(shape(tmp, "temporal")).unionByName(shape(ind, "indicator", "indicator")))

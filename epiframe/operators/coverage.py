"""Coverage and lineage summaries of the stored fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.dates import parse_day
from epiframe.functions.numeric import is_missing, nan_to_null
from epiframe.functions.text import normalize_key
from epiframe.operators.partitions import dealt_by_key


def _present(c: str = "value"):
    return ~is_missing(F.col(c))


def date_coverage(facts: DataFrame) -> DataFrame:
    """Per day: rows, distinct canonical locations, rows with a present value."""
    f = facts.select(parse_day(F.col("date")).alias("date"),
                     normalize_key(F.col("location_key")).alias("loc"), "value")
    return f.groupBy("date").agg(F.count(F.lit(1)).alias("row_count"),
                                 F.count_distinct("loc").alias("locations"),
                                 F.count_if(_present()).alias("filled"))


def location_coverage(facts: DataFrame) -> DataFrame:
    """Per canonical location: first and last day, distinct days, rows and
    rows with a present value.

    Rows are first reduced to one per (location, day) with partial
    aggregation, so a location holding a large share of the rows is spread
    across its days before the per-location exchange.
    """
    f = (facts.where(F.col("location_key").isNotNull())
         .select(normalize_key(F.col("location_key")).alias("location_key"),
                 parse_day(F.col("date")).alias("day"), "value"))
    per_day = f.groupBy("location_key", "day").agg(F.count(F.lit(1)).alias("n"),
                                                   F.count_if(_present()).alias("k"))
    return per_day.groupBy("location_key").agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date"),
        F.count("day").alias("days"), F.sum("n").alias("row_count"), F.sum("k").alias("filled"))


def load_history(facts: DataFrame) -> DataFrame:
    """Per load (created_at, user_id, source): rows, filled rows, first and
    last day and distinct stored location keys."""
    d = parse_day(F.col("date"))
    return facts.groupBy("created_at", "user_id", "source").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(_present()).alias("filled"),
        F.min(d).alias("first_date"), F.max(d).alias("last_date"),
        F.count_distinct("location_key").alias("locations"))


def repeated_fact_keys(facts: DataFrame) -> DataFrame:
    """Canonical (location, day, indicator) keys stored more than once, with
    distinct present values and distinct loads. Only the rows of such keys are
    kept for the distinct counts."""
    fact = ("location_key", "date", "indicator")
    f = facts.select(normalize_key(F.col("location_key")).alias("location_key"),
                     parse_day(F.col("date")).alias("date"), "indicator",
                     nan_to_null(F.col("value")).alias("value"), "created_at")
    copies = F.count(F.lit(1)).over(Window.partitionBy(*fact))
    return (dealt_by_key(f, *fact).withColumn("copies", copies).where(F.col("copies") > 1)
            .groupBy(*fact, "copies")
            .agg(F.count_distinct("value").alias("distinct_values"), F.count_distinct("created_at").alias("loads")))


def value_anomalies(facts: DataFrame, k: float = 1.5) -> DataFrame:
    """Present values that are negative or outside the indicator's
    [q1 - k*iqr, q3 + k*iqr] fences (exact interpolated quartiles).

    The fences are one row per indicator, broadcast back to the facts.
    """
    from epiframe.operators.joins import bounded_broadcast
    from epiframe.operators.quantiles import exact_quantiles
    f = facts.select("location_key", "date", "indicator", nan_to_null(F.col("value")).alias("value"),
                     "record_id").where(F.col("value").isNotNull())
    qs, _ = exact_quantiles(f, "indicator", "value", (0.25, 0.75))
    rows = [(ind, q1 - k * (q3 - q1), q3 + k * (q3 - q1)) for ind, (q1, q3) in qs.items()]
    fences = facts.sparkSession.createDataFrame(rows, "_ind string, _lo double, _hi double")
    j = f.join(bounded_broadcast(fences), F.col("indicator") == F.col("_ind"))
    neg = F.col("value") < 0
    out = (F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi"))
    return (j.select("location_key", "date", "indicator", "value", "record_id",
                     neg.alias("is_negative"), out.alias("is_outlier"))
            .where(F.col("is_negative") | F.col("is_outlier")))


def preview_rows(df: DataFrame, keys, n: int = 5) -> DataFrame:
    """The first `n` rows in a stable order: `keys`, then every other column,
    ascending with NULL first. A distributed top-n, not a full sort."""
    rest = [c for c in df.columns if c not in keys]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in list(keys) + rest]).limit(n)

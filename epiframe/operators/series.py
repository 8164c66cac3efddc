"""Daily series of the stored facts: gaps, spikes and revisions.

All jobs take compacted facts (one row per location, day and indicator, see
`mutations.compact_latest`), so a series holds one row per day at most and its
window stays small however many loads or copies the table holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.dates import parse_day
from epiframe.functions.numeric import nan_to_null
from epiframe.functions.text import normalize_key
from epiframe.operators.partitions import dealt_by_key

SERIES = ("location_key", "indicator")


def present_values(compacted: DataFrame) -> DataFrame:
    """(location_key, indicator, date, value) of the facts that have all four."""
    return compacted.select(*SERIES, parse_day(F.col("date")).alias("date"), "value").dropna()


def latest_day(facts: DataFrame) -> dt.date | None:
    """The latest real day of any row."""
    return facts.agg(F.max(parse_day(F.col("date")))).first()[0]


def reporting_gaps(compacted: DataFrame, snapshot: dt.date | None = None) -> DataFrame:
    """Per series: first and last day with a value, days without one up to the
    snapshot, the longest run of these with its first day (the earliest of
    equal ones), and the days since the last value.

    The snapshot is the latest day of the table, with or without a value, unless given.
    """
    snapshot = snapshot or latest_day(compacted)
    days = Window.partitionBy(*SERIES).orderBy("date")
    gap = F.date_diff("date", F.lag("date").over(days)) - 1
    run = F.when(gap > 0, F.struct(gap.alias("length"), (-F.unix_date("date") + gap).alias("earliest")))
    silence = F.date_diff(F.lit(snapshot).cast("date"), F.col("last_date"))
    found = (present_values(compacted).withColumn("run", run).groupBy(*SERIES)
             .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                  F.count("*").alias("days"), F.max("run").alias("run"))
             .withColumn("silent_days", silence.cast("long")))
    longest, silent = F.coalesce("run.length", F.lit(0)), F.col("silent_days")
    return found.select(
        *SERIES, "first_date", "last_date",
        (F.date_diff("last_date", "first_date") + 1 - F.col("days") + silent).alias("missing_days"),
        F.greatest(longest, silent).cast("long").alias("longest_gap"),
        F.when(silent > longest, F.date_add("last_date", 1))
        .otherwise(F.date_from_unix_date((-F.col("run.earliest")).cast("int"))).alias("gap_start"), "silent_days")


def _median(values: Column) -> Column:
    """Median of an array; for an even size, the mean of the middle two."""
    ordered, size = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def cleaned_series(compacted: DataFrame, reach: int = 7, width: float = 3.0, fewest: int = 5,
                   longest_gap: int = 7) -> DataFrame:
    """Every series without its spikes and with its short gaps filled.

    A value is a spike when it lies more than `width` scaled median deviations
    from the median of itself and up to `reach` values on each side (at least
    `fewest` together). Spikes, and runs of up to `longest_gap` days without a
    value, take the straight line between the nearest reported days, NULL where
    there is none on one side. Reported values never change. `origin` says
    which of reported, spike and missing a day is.
    """
    days = Window.partitionBy(*SERIES).orderBy("date")
    near = F.collect_list("value").over(days.rowsBetween(-reach, reach))
    middle = F.col("_median")
    rows = (present_values(compacted).withColumn("_near", near).withColumn("_median", _median(F.col("_near")))
            .withColumn("_spread", _median(F.transform("_near", lambda v: F.abs(v - middle)))))
    spike = (F.size("_near") >= fewest) & (F.abs(F.col("value") - middle) > width * 1.4826 * F.col("_spread"))
    point = F.when(~F.col("_spike"), F.struct("date", "value"))
    rows = rows.withColumn("_spike", spike).withColumns({
        "_before": F.last(point, True).over(days.rowsBetween(Window.unboundedPreceding, 0)),
        "_after": F.first(point, True).over(days.rowsBetween(0, Window.unboundedFollowing)),
        "_later": F.first(point, True).over(days.rowsBetween(1, Window.unboundedFollowing)),
        "_next": F.lead("date").over(days)})
    missing = F.date_diff("_next", "date") - 1
    gap = F.when(missing.between(1, longest_gap), F.sequence(F.date_add("date", 1), F.date_sub("_next", 1)))
    own = F.array(F.struct(F.col("date"), F.col("value").alias("reported"), F.when(F.col("_spike"), "spike")
                           .otherwise("reported").alias("origin"), F.col("_after").alias("after")))
    filled = F.transform(F.coalesce(gap, F.array().cast("array<date>")), lambda day: F.struct(
        day.alias("date"), F.lit(None).cast("double").alias("reported"), F.lit("missing").alias("origin"),
        F.col("_later").alias("after")))
    rows = rows.select(*SERIES, F.col("_before").alias("before"), F.inline(F.concat(own, filled)))
    slope = (F.col("after.value") - F.col("before.value")) / F.date_diff("after.date", "before.date")
    line = F.col("before.value") + slope * F.date_diff("date", "before.date")
    return rows.select("location_key", "date", "indicator", "reported", "origin",
                       F.when(F.col("origin") == "reported", F.col("reported")).otherwise(line).alias("value"))


def value_revisions(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Every value that a fact has had, and from when to when it held.

    Stored rows state a value as of `updated_at`, corrections as of
    `changed_at`; of several at one time the largest counts, NULL lowest. A
    statement that repeats the value in force starts no new period.
    """
    def stated(rows: DataFrame, at: str) -> DataFrame:
        return rows.select(normalize_key(F.col("location_key")).alias("location_key"),
                           parse_day(F.col("date")).alias("date"), "indicator", F.col(at).alias("valid_from"),
                           nan_to_null(F.col("value")).alias("value"))

    fact = ("location_key", "date", "indicator")
    times = Window.partitionBy(*fact).orderBy("valid_from")
    statements = stated(facts, "updated_at").unionByName(stated(changes, "changed_at"))
    one_each = (dealt_by_key(statements, *fact)
                .groupBy(*fact, "valid_from").agg(F.max("value").alias("value")))
    first = F.row_number().over(times) == 1
    starts = one_each.withColumn("_new", first | ~F.lag("value").over(times).eqNullSafe(F.col("value"))).where("_new")
    return starts.select(*fact, "valid_from", F.lead("valid_from").over(times).alias("valid_to"), "value")

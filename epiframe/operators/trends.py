"""Per-country trends over the geo-enriched facts: correlation, straight-line
fits and forecasts, all from algebraic aggregates (no data leaves the
executors except one small row per country)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.defaults import GENDER_INDICATORS

EPOCH = dt.date(2023, 1, 1)


def rate_correlation(rates: DataFrame, x: str = "confirmed_per_100k",
                     y: str = "vaccinated_share") -> DataFrame:
    """Pearson correlation of two columns over rows where both are present;
    NULL for fewer than two rows or zero variance."""
    r = rates.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = r.agg(F.count(F.lit(1)).alias("countries"), F.corr(x, y).alias("_c"),
                F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"))
    ok = (F.col("countries") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return agg.select("countries", F.when(ok, F.col("_c")).alias("correlation"))


def daily_country_totals(enriched: DataFrame, indicators=GENDER_INDICATORS,
                         epoch: dt.date = EPOCH) -> DataFrame:
    """Per matched country and day: total positive value of the indicators,
    with x = days since `epoch`."""
    base = enriched.where((F.col("value") > 0) & F.col("country").isNotNull()
                          & F.col("date").isNotNull() & F.col("indicator").isin(*indicators))
    t = base.groupBy("country", "date").agg(F.sum("value").alias("total"))
    return t.withColumn("x", F.datediff(F.col("date"), F.lit(epoch)).cast("double"))


def trend_fit(totals: DataFrame) -> DataFrame:
    """Ordinary least squares total = intercept + slope * x per country.

    slope and intercept are NULL with fewer than two distinct x; r2 is NULL
    when the totals have zero variance.
    """
    g = totals.groupBy("country").agg(
        F.count(F.lit(1)).alias("points"), F.covar_pop("x", "total").alias("_cxy"),
        F.var_pop("x").alias("_vx"), F.var_pop("total").alias("_vy"),
        F.avg("x").alias("_mx"), F.avg("total").alias("_my"), F.max("x").alias("last_x"))
    slope = F.when(F.col("_vx") > 0, F.col("_cxy") / F.col("_vx"))
    r2 = F.when((F.col("_vx") > 0) & (F.col("_vy") > 0),
                F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return g.select("country", "points", slope.alias("slope"),
                    (F.col("_my") - slope * F.col("_mx")).alias("intercept"), r2.alias("r2"),
                    "last_x")


def forecast(fits: DataFrame, horizon: int = 7, epoch: dt.date = EPOCH) -> DataFrame:
    """Projected daily totals for the `horizon` days after each country's
    last observed day, from its fitted line (countries without a line are
    left out); negative projections are floored at 0."""
    f = fits.where(F.col("slope").isNotNull())
    steps = f.select("country", "slope", "intercept", "last_x", "r2",
                     F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("days_ahead"))
    x = F.col("last_x") + F.col("days_ahead")
    return steps.select(
        "country", "days_ahead",
        F.date_add(F.lit(epoch), x.cast("int")).alias("date"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * x).alias("forecast_total"),
        F.col("r2").alias("fit_r2"))


def rolling_daily_mean(facts: DataFrame, indicator: str = "new_confirmed", days: int = 7) -> DataFrame:
    """Per canonical location and day: the day's value of `indicator` and its
    trailing `days`-day mean over the days that reported.

    Repeated and older-load copies of a day's fact collapse to the largest
    value first, so each window partition holds at most one row per day of
    one location, however many rows that location has.
    """
    from pyspark.sql.window import Window

    from epiframe.functions.dates import parse_day
    from epiframe.functions.numeric import nan_to_null
    from epiframe.functions.text import normalize_key
    f = (facts.where(F.col("indicator") == indicator)
         .select(normalize_key(F.col("location_key")).alias("location_key"),
                 parse_day(F.col("date")).alias("date"), nan_to_null(F.col("value")).alias("value"))
         .where(F.col("location_key").isNotNull() & F.col("date").isNotNull() & F.col("value").isNotNull()))
    daily = f.groupBy("location_key", "date").agg(F.max("value").alias("value"))
    w = (Window.partitionBy("location_key").orderBy(F.unix_date(F.col("date")))
         .rangeBetween(-(days - 1), 0))
    return daily.select("location_key", "date", "value",
                        F.avg("value").over(w).alias("rolling_mean"),
                        F.count(F.lit(1)).over(w).alias("days_in_window"))


def lagged_correlation(facts: DataFrame, population: DataFrame, x: str = "stringency_index",
                       y: str = "new_confirmed", max_lag: int = 28) -> DataFrame:
    """Pearson correlation of indicator `x` with indicator `y` per 100,000
    people some calendar days later, one row per delay from 0 to `max_lag`.

    `facts` hold each (location_key, date, indicator) once, `population` one
    value per location. Each day's `x` is sent to the days it is compared
    with, so the join is on location and day and a large location is spread
    over its days. NULL with fewer than two pairs or when a side never varies.
    """
    from epiframe.functions.dates import parse_day
    f = facts.where(F.col("value").isNotNull() & F.col("location_key").isNotNull() & F.col("date").isNotNull())
    f = f.select("location_key", parse_day(F.col("date")).alias("day"), "indicator", "value")
    people = population.where(F.col("value") > 0).select("location_key", F.col("value").alias("people"))
    lags = F.sequence(F.lit(0), F.lit(max_lag))
    left = (f.where(F.col("indicator") == x)
            .select("location_key", "day", F.col("value").alias("x"), F.explode(lags).alias("lag_days"))
            .withColumn("day", F.date_add("day", F.col("lag_days"))))
    right = (f.where(F.col("indicator") == y).join(people, "location_key")
             .select("location_key", "day", (F.col("value") / F.col("people") * 100000.0).alias("y")))
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    found = (left.join(right, ["location_key", "day"]).groupBy("lag_days")
             .agg(F.count(F.lit(1)).alias("pairs"), F.when(varies, F.corr("x", "y")).alias("correlation")))
    every = facts.sparkSession.range(max_lag + 1).select(F.col("id").cast("int").alias("lag_days"))
    return every.join(F.broadcast(found), "lag_days", "left").fillna(0, ["pairs"])


def gender_risk_ratio(latest: DataFrame) -> DataFrame:
    """Confirmed-case rates of men and women per country, and their risk ratio.

    Takes the latest value per location and indicator. The Mantel-Haenszel
    ratio weighs the comparison within each location, so it doesn't follow
    where more men or women live. Above 1, men are at higher risk. Locations
    need all four figures above 0, and no more cases than people.
    """
    names = {"cumulative_confirmed_male": "m", "cumulative_confirmed_female": "f", "population_male": "pm", "population_female": "pf"}
    figures = latest.where(F.col("indicator").isin(*names)).groupBy("location_key").agg(
        *[F.max(F.when(F.col("indicator") == name, F.col("value"))).alias(short) for name, short in names.items()])
    m, f, pm, pf = map(F.col, names.values())
    usable = figures.where((m > 0) & (f > 0) & (m <= pm) & (f <= pf))
    return usable.groupBy(F.substring_index("location_key", "_", 1).alias("country_code")).agg(
        F.count("*").alias("locations"), (F.sum(m) / F.sum(pm) * 100000).alias("male_rate"),
        (F.sum(f) / F.sum(pf) * 100000).alias("female_rate"),
        (F.sum(m * pf / (pm + pf)) / F.sum(f * pm / (pm + pf))).alias("risk_ratio"))

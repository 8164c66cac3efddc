"""A location holding a third of all rows: per-location jobs must give the
same answers as a brute-force computation."""

import datetime as dt
import random

import pandas as pd

from epiframe.operators import coverage as CV
from epiframe.operators import mutations as M
from epiframe.operators.reports import latest_value_per_location

COLS = ("location_key string, date string, latitude double, longitude double, indicator string, "
        "value double, created_at timestamp, updated_at timestamp, record_id long, commit_dt timestamp, "
        "user_id string, source string")


def _facts(spark):
    rnd = random.Random(11)
    t0, t1 = dt.datetime(2023, 7, 1), dt.datetime(2023, 5, 1)
    rows = []
    for i in range(3000):
        key = "hot_01" if i % 3 == 0 else f"loc_{rnd.randint(0, 40):02d}"
        if rnd.random() < 0.1:
            key = " " + key.upper()
        day = f"2023-{rnd.randint(1, 6)}-{rnd.randint(1, 28)}"
        v = rnd.choice([None, float("nan"), float(rnd.randint(-5, 50))])
        load = t0 if rnd.random() < 0.8 else t1
        rows.append((key, day, 1.0, 2.0, rnd.choice(["a", "b"]), v, load, load, i, load, "u", "s"))
    return spark.createDataFrame(rows, COLS), rows


def _canon(rows):
    df = pd.DataFrame(rows, columns=[c.split()[0] for c in COLS.split(", ")])
    df["key"] = df.location_key.str.strip().str.lower()
    df["day"] = pd.to_datetime(df.date, format="%Y-%m-%d").dt.date
    return df


def test_location_coverage_with_a_hot_key(spark):
    facts, rows = _facts(spark)
    got = {r.location_key: r for r in CV.location_coverage(facts).collect()}
    df = _canon(rows)
    for key, g in df.groupby("key"):
        r = got[key]
        assert r.row_count == len(g) and r.days == g.day.nunique()
        assert r.filled == int(g.value.notna().sum()) and r.first_date == g.day.min()


def test_latest_value_with_a_hot_key(spark):
    facts, rows = _facts(spark)
    got = {(r.location_key, r.indicator): r for r in latest_value_per_location(facts).collect()}
    df = _canon(rows)
    df = df[df.value.notna()]
    for (key, ind), g in df.groupby(["key", "indicator"]):
        last = g[g.day == g.day.max()]
        r = got[(key, ind)]
        assert r.latest_date == g.day.max() and r.value == last.value.max() and r.row_count == len(last)


def test_compaction_with_a_hot_key(spark):
    facts, rows = _facts(spark)
    got = {(r.location_key, r.date, r.indicator): r for r in M.compact_latest(facts).collect()}
    df = _canon(rows)
    df["date_txt"] = df.day.map(lambda d: d.strftime("%Y-%m-%d"))
    for (key, d, ind), g in df.groupby(["key", "date_txt", "indicator"]):
        best = g.sort_values(["created_at", "record_id"]).iloc[-1]
        assert got[(key, d, ind)].record_id == best.record_id
    assert len(got) == df.groupby(["key", "date_txt", "indicator"]).ngroups

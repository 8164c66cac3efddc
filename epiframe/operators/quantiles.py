"""Exact quantiles by distributed selection, in bounded memory.

The value at 0-based rank k of a group is found by narrowing a bracket
[lo, hi] known to contain it:

1. A quantile sketch (`percentile_approx`, rank error at most n / accuracy)
   of the bracket's values at a fine grid of fractions gives data values on
   both sides of rank k; with one grid step of margin on each side they
   bound the k-th value for certain.
2. The next pass counts the values below the new bracket and, once the
   bracket is predicted to hold at most `max_bracket` values, returns the
   distinct values inside it with their multiplicities; the answer is the
   (k - below)-th of them in order.

The first sketch is computed in the same aggregation as the caller's other
statistics (count, mean, ...), so a profile costs two passes up to about
`max_bracket * grid / 4` values per group; each further pass divides the
bracket by about `grid / 4`. At most `max_total` values (with their
multiplicities) reach the driver in one pass; brackets beyond that budget
are narrowed again instead. Each pass is one grouped aggregation with
partial aggregation, joined to a one-row-per-group table of bracket bounds
(broadcast), so nothing is shuffled but small partial aggregates, no task or
the driver holds more than `max_bracket` values of a bracket, and a value
repeated many times (lo == hi) is resolved without collecting anything.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _ranks(n: int, q: float):
    pos = (n - 1) * q
    lo = math.floor(pos)
    return lo, min(lo + 1, n - 1), pos - lo


def _narrow(s, rank, cnt, eps, grid):
    """New (lo, hi, predicted size) around `rank` of `cnt` from grid sketch `s`."""
    f = rank / cnt
    i_lo = max(0, math.floor((f - eps) * grid) - 1)
    i_hi = min(grid, math.ceil((f + eps) * grid) + 1)
    lo = s[i_lo] if i_lo > 0 else None
    hi = s[i_hi] if i_hi < grid else None
    size = int(math.ceil((i_hi - i_lo) / grid * cnt + 2 * eps * cnt)) + 1
    return lo, hi, size


def _value_at(vals, lo, hi, rank):
    """The rank-th value (0-based) of the bracket from sorted (value, multiplicity) pairs."""
    seen = 0
    for x, m in vals:
        if (lo is not None and x < lo) or (hi is not None and x > hi):
            continue
        if rank < seen + m:
            return x
        seen += m
    raise RuntimeError("bracket holds fewer values than counted")


def exact_quantiles(df: DataFrame, group: str, value: str, qs=(0.25, 0.5, 0.75),
                    extra_aggs: dict | None = None, grid: int = 1024, accuracy: int = 10000,
                    max_bracket: int = 200_000, max_total: int = 1_000_000):
    """({group value: [quantile per q]}, {group value: Row of extra_aggs}).

    Quantiles are linearly interpolated at (n-1)*q over the group's values,
    ignoring NULL and NaN. `extra_aggs` ({name: Column}) are aggregated in
    the first pass, over the same rows (the group column is named `g` and
    the value `v` there), and returned per group.
    """
    spark = df.sparkSession
    extra_aggs = extra_aggs or {}
    data = df.select(F.col(group).cast("string").alias("g"), F.col(value).cast("double").alias("v"),
                     *[F.col(c) for c in df.columns if c not in (group, value)])
    present = F.col("v").isNotNull() & ~F.isnan("v")
    pcts = [i / grid for i in range(grid + 1)]
    eps = 1.0 / accuracy
    first = data.groupBy("g").agg(
        F.count_if(present).alias("_n"),
        F.percentile_approx(F.when(present, F.col("v")), pcts, accuracy).alias("_s"),
        *[c.alias(name) for name, c in extra_aggs.items()]).collect()
    counts = {r.g: r["_n"] for r in first}
    extras = {r.g: r for r in first}
    result = {}
    state = {}  # (g, k) -> (lo, hi, predicted size)
    for r in first:
        n = r["_n"]
        if not n:
            continue
        for q in qs:
            for k in _ranks(n, q)[:2]:
                if (r.g, k) not in state:
                    lo, hi, size = _narrow(r["_s"], k, n, eps, grid)
                    if lo is not None and lo == hi:
                        result[(r.g, k)] = lo
                    state[(r.g, k)] = (lo, hi, size)
    vdata = data.where(present).select("g", "v")
    while True:
        pending = {t: s for t, s in state.items() if t not in result}
        if not pending:
            break
        slots = {}  # g -> {(lo, hi): [slot index, collect?, [k...]]}
        budget = max_total  # values returned to the driver in this round, at most
        for (g, k), (lo, hi, size) in sorted(pending.items(), key=lambda t: t[1][2]):
            gs = slots.setdefault(g, {})
            if (lo, hi) not in gs:
                collect = size <= max_bracket and size <= budget
                if collect:
                    budget -= size
                gs[(lo, hi)] = [len(gs), collect, []]
            gs[(lo, hi)][2].append(k)
        width = max(len(gs) for gs in slots.values())
        fields = [T.StructField("g", T.StringType(), True)]
        for j in range(width):
            fields += [T.StructField(f"_lo{j}", T.DoubleType(), True),
                       T.StructField(f"_hi{j}", T.DoubleType(), True),
                       T.StructField(f"_on{j}", T.BooleanType(), False),
                       T.StructField(f"_c{j}", T.BooleanType(), False)]
        rows = []
        for g, gs in slots.items():
            row = [g] + [None, None, False, False] * width
            for (lo, hi), (j, collect, _) in gs.items():
                row[1 + 4 * j: 5 + 4 * j] = [lo, hi, True, collect]
            rows.append(tuple(row))
        bounds = F.broadcast(spark.createDataFrame(rows, T.StructType(fields)))
        j = vdata.join(bounds, "g")
        v = F.col("v")
        inb, below, sketch, ends = [], [], [], []
        for s in range(width):
            lo, hi, on, col = (F.col(f"_lo{s}"), F.col(f"_hi{s}"), F.col(f"_on{s}"), F.col(f"_c{s}"))
            inb.append(on & (lo.isNull() | (v >= lo)) & (hi.isNull() | (v <= hi)))
            below.append(F.sum((on & lo.isNotNull() & (v < lo)).cast("long")).alias(f"below{s}"))
            # Only values between the two ends: a bracket always shrinks, however many rows tie at its ends.
            inner = (lo.isNull() | (v > lo)) & (hi.isNull() | (v < hi))
            sketch.append((s, on & inner & ~col))
            ends += [F.count_if(inb[-1] & (v == lo)).alias(f"atlo{s}"), F.count_if(inb[-1] & (v == hi)).alias(f"athi{s}")]
        any_sketch = any(not c for gs in slots.values() for (_, c, _) in gs.values())
        in_collect = functools.reduce(lambda a, b: a | b,
                                      [b & F.col(f"_c{s}") for s, b in enumerate(inb)])
        collect_key = F.when(in_collect, v)
        # One codegen'd aggregation: per group, the count of every distinct
        # value inside a collecting bracket (NULL key for all other rows), and
        # per slot the count of values below the bracket and inside it.
        parts = (j.groupBy("g", collect_key.alias("_key"))
                 .agg(F.count(F.lit(1)).alias("_m"), *below, *ends,
                      *[F.sum(b.cast("long")).alias(f"cnt{s}") for s, b in enumerate(inb)]))
        totals = {}
        values = {}
        for r in parts.collect():
            t = totals.setdefault(r.g, [0] * (4 * width))
            for s in range(width):
                t[2 * width + s] += r[f"atlo{s}"]
                t[3 * width + s] += r[f"athi{s}"]
                t[s] += r[f"below{s}"] or 0
                t[width + s] += r[f"cnt{s}"] or 0
            if r["_key"] is not None:
                values.setdefault(r.g, []).append((r["_key"], r["_m"]))
        sk = {}
        if any_sketch:
            sk = {r.g: r for r in j.groupBy("g").agg(*[
                F.percentile_approx(F.when(c, v), pcts, accuracy).alias(f"sk{s}")
                for s, c in sketch]).collect()}
        for g, gs in slots.items():
            t = totals.get(g, [0] * (4 * width))
            vals = sorted(values.get(g, []))
            for (lo, hi), (s, collect, ks) in gs.items():
                below_n, cnt, at_lo, at_hi = t[s::width]
                for k in ks:
                    rank = k - below_n
                    if cnt == 0 or not 0 <= rank < cnt:
                        state[(g, k)] = (None, None, counts[g])
                    elif rank < at_lo:
                        result[(g, k)] = lo
                    elif rank >= cnt - at_hi:
                        result[(g, k)] = hi
                    elif collect:
                        result[(g, k)] = _value_at(vals, lo, hi, rank)
                    else:
                        nlo, nhi, size = _narrow(sk[g][f"sk{s}"], rank - at_lo, cnt - at_lo - at_hi, eps, grid)
                        if nlo is not None and nlo == nhi:
                            result[(g, k)] = nlo
                        state[(g, k)] = (nlo, nhi, size)
    out = {}
    for g, n in counts.items():
        if not n:
            out[g] = [None] * len(qs)
            continue
        vals = []
        for q in qs:
            a, b, frac = _ranks(n, q)
            va, vb = result[(g, a)], result[(g, b)]
            vals.append(va + (vb - va) * frac if frac and va != vb else va)  # infinities have no difference
        out[g] = vals
    return out, extras

"""Interleave the sources of a corpus so that any prefix follows target weights.

Every source's documents are lined up in a random but repeatable order and
cut into blocks of equal size. Pfair scheduling gives the j-th block of a
source with weight w a release time floor(j / w) and a deadline
ceil((j + 1) / w); earliest deadline first then fills one slot after the
other. At any slot, each source is less than one block away from its share.
The schedule repeats, so one period is computed and applied to all blocks.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_CHARS = 100_000
PERIOD = 1000
ROWS_PER_CHUNK = 5000


def quotas(weights: dict[str, float], period: int = PERIOD) -> dict[str, int]:
    """Whole slots per period for each source, one at least, by largest remainder."""
    period, total = max(period, 2 * len(weights)), sum(weights.values())
    spare = period - len(weights)
    exact = {name: spare * weight / total if total else spare / len(weights) for name, weight in weights.items()}
    slots = {name: 1 + int(share) for name, share in exact.items()}
    by_rest = sorted(exact, key=lambda name: (int(exact[name]) - exact[name], name))
    for name in by_rest[:period - sum(slots.values())]:
        slots[name] += 1
    return slots


def schedule(slots: dict[str, int]) -> list[tuple[str, int]]:
    """One period: the source and its block number for every slot."""
    period = sum(slots.values())
    waiting = [(0, name, 0) for name in sorted(slots)]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    order = []
    for now in range(period):
        while waiting and waiting[0][0] <= now:
            _, name, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * period // slots[name]), name, block))
        _, name, block = heapq.heappop(ready)
        order.append((name, block))
        if block + 1 < slots[name]:
            heapq.heappush(waiting, (max(now + 1, (block + 1) * period // slots[name]), name, block + 1))
    return order


def tempered_weights(docs: DataFrame, exponent: float = 0.5) -> dict[str, float]:
    """Weights between the natural shares (1) and equal shares (0) of the sources."""
    sizes = docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(
        F.sum(F.coalesce(F.char_length("text"), F.lit(0)) + 1).alias("size")).collect()
    return {row["source"]: float(row["size"]) ** exponent for row in sizes}


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_chars: int = BLOCK_CHARS,
                period: int = PERIOD) -> DataFrame:
    """Add `mix_slot` and `mix_key` to every row of (doc_id, text, source).

    Reading the rows ordered by these two gives the mixture; no row is dropped
    or repeated. Once a source has run out, its slots are left out and the
    others go on in their proportions. Without `weights`, tempered_weights()
    sets them. A source without a weight gets one slot per period; a null
    source counts as the empty name. Weights are rounded to whole slots.
    Columns with the two names are replaced, all others pass through.
    """
    docs = docs.drop("mix_slot", "mix_key")
    natural = tempered_weights(docs)
    slots = quotas({name: (weights or natural).get(name, 0.0) for name in natural} if natural else {"": 1.0}, period)
    period = sum(slots.values())
    one_period = docs.sparkSession.createDataFrame(
        [(name, block, slot, slots[name]) for slot, (name, block) in enumerate(schedule(slots))],
        "_source string, _turn long, _slot long, _quota long")
    quota = one_period.select("_source", "_quota").distinct()

    chunks = max(1, docs.count() // ROWS_PER_CHUNK)
    keyed = docs.withColumns({
        "_source": F.coalesce("source", F.lit("")), "mix_key": F.xxhash64("doc_id"),
        "_chunk": F.pmod(F.xxhash64("doc_id", F.lit("chunk")), F.lit(chunks)),
        "_size": (F.coalesce(F.char_length("text"), F.lit(0)) + 1).cast("long")})
    # The size of all earlier documents of the source: of earlier chunks, then within the chunk.
    totals = keyed.groupBy("_source", "_chunk").agg(F.sum("_size").alias("_total"))
    earlier = totals.select("_source", "_chunk", (F.sum("_total").over(
        Window.partitionBy("_source").orderBy("_chunk")) - F.col("_total")).alias("_earlier"))
    within = F.sum("_size").over(Window.partitionBy("_source", "_chunk").orderBy("mix_key", "doc_id")
                                 .rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size")
    blocks = (keyed.withColumn("_within", within).join(earlier, ["_source", "_chunk"]).join(F.broadcast(quota), "_source")
              .withColumn("_block", F.floor((F.col("_earlier") + F.col("_within")) / block_chars))
              .withColumn("_turn", F.col("_block") % F.col("_quota")))
    placed = blocks.join(F.broadcast(one_period.drop("_quota")), ["_source", "_turn"]).withColumn(
        "mix_slot", F.floor(F.col("_block") / F.col("_quota")) * period + F.col("_slot"))
    return placed.select(*docs.columns, "mix_slot", "mix_key")

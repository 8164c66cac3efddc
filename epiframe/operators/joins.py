"""Join helpers: broadcast a lookup only when its size is proven small."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.defaults import BROADCAST_MAX_ROWS

log = logging.getLogger(__name__)


def bounded_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark `lookup` for broadcast when it has at most `max_rows` rows.

    The check reads at most `max_rows + 1` rows of the (already pruned and
    filtered) lookup. Above the bound the lookup is returned unchanged and
    Spark plans a shuffle join, with adaptive execution free to pick again.
    """
    n = lookup.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(lookup)
    log.info("lookup has more than %d rows; not broadcasting it", max_rows)
    return lookup


def null_safe_on(left: DataFrame, right: DataFrame, keys) -> F.Column:
    """Join condition on several keys where NULL equals NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


_PAGE = 15  # a bitmap holds 2 ** 15 bits
_MOST_BITS = 2 ** 30


def split_by_key(rows: DataFrame, keys, others: DataFrame, other_keys, other_count: int) -> tuple[DataFrame, DataFrame]:
    """Rows whose key may be in `others`, and rows whose key surely isn't.

    Only the first need a join. The keys of `others` set bits in bitmaps of
    about two bytes a key, which are broadcast; few rows meet a bit that another key set.
    """
    size = min(16 * other_count + 1, _MOST_BITS)
    def place(names):
        spot = F.pmod(F.xxhash64(*names), F.lit(size))
        return {"_page": F.shiftright(spot, _PAGE), "_bit": spot.bitwiseAND(F.lit(2 ** _PAGE - 1))}
    bitmaps = (others.select(*[c.alias(name) for name, c in place(other_keys).items()]).repartition("_page")
               .groupBy("_page").agg(F.bitmap_construct_agg("_bit").alias("_bitmap")))
    marked = rows.withColumns(place(keys)).join(F.broadcast(bitmaps), "_page", "left")
    byte = F.substr(F.col("_bitmap"), (F.shiftright("_bit", 3) + 1).cast("int"), F.lit(1))
    bit = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), F.col("_bit").bitwiseAND(F.lit(7)).cast("int"))
    found = F.coalesce(bit == 1, F.lit(False))
    return marked.where(found).select(*rows.columns), marked.where(~found).select(*rows.columns)

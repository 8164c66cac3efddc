"""Remove long passages that occur more than once in a corpus, byte for byte.

1. Every string of `length` bytes is named by the smallest hash among the
   short grams in it, so equal strings share a name wherever they occur.
   Neighbouring strings named by one gram form a stretch. Names that occur once
   can't repeat; stretches that are equal as a whole repeat all over.
2. What is left are mostly the edges of repeated passages. Their texts are
   gathered by name and indexed: a Burrows-Wheeler transform, kept as runs
   with the text positions of the run heads as samples. The longest match of
   a sampled position is measured; from one position to the next it shrinks
   by one until the next sample. Streaming over the text so gives its matching
   statistics, and positions that match `length` bytes or more are marked.
3. Names with very many different stretches would fill one index. They are
   divided by the text beside the gram, before it or behind it, until each
   group fits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.storage import stored

LENGTH = 200
GRAM = 50
INDEX_BITS = 21  # symbols per index: two ranks and a position fit in 64 bits
MOST_STRETCHES = 1000

_rng = np.random.default_rng(7)
_VALUES = _rng.integers(1, 2 ** 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]  # of the base and of its inverse, modulo 2^64


def _prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums whose differences, times the inverse power, are hashes of any range."""
    size = len(data) + 1
    if len(_powers[0]) < size:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2 ** 64))):
            factors = np.full(2 * size, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    sums = np.zeros(size, np.uint64)
    np.cumsum(_VALUES[data] * _powers[0][:size - 1], out=sums[1:])
    return sums, _powers[1]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def stretches(text: bytes, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Neighbouring strings whose smallest gram is the same one: (name, start, count, lead, whole).

    `lead` is how far the gram lies behind the start, `whole` a hash of the stretch's text.
    """
    if len(text) < length:
        return (np.zeros(0, np.int64),) * 5
    sums, inverse = _prefix_sums(np.frombuffer(text, np.uint8))
    hashes = _mixed((sums[gram:] - sums[:-gram]) * inverse[:len(sums) - gram])
    # The upper half of each hash above its position: the minimum tells which gram it is, the first of equals.
    smallest = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    grams, span = length - gram + 1, 1
    while 2 * span <= grams:
        smallest = np.minimum(smallest[:-span], smallest[span:])
        span *= 2
    if span < grams:
        smallest = np.minimum(smallest[:span - grams], smallest[grams - span:])
    start = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1]))
    count = np.diff(np.append(start, len(smallest)))
    at = (smallest[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = _mixed((sums[start + count + length - 1] - sums[start]) * inverse[start] + count.astype(np.uint64))
    return hashes[at].view(np.int64), start, count, at - start, whole.view(np.int64)


def matching_statistics(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The longest match of every position elsewhere in the texts, and where each text starts."""
    sizes = np.array([len(text) + 1 for text in texts])
    starts = np.cumsum(sizes) - sizes
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + len(texts)
    symbols[starts + sizes - 1] = np.arange(len(texts))  # an end of its own for each text: no match crosses it
    total = len(symbols)

    # Sort the suffixes by their first 1, 2, 4 ... symbols until all differ.
    rank, depth, ranks = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1, []
    while True:
        ranks.append(rank.astype(np.int32))
        following = np.append(rank[depth:] + 1, np.zeros(min(depth, total), np.int64))[:total]
        keyed = np.sort(rank << 2 * INDEX_BITS | following << INDEX_BITS | np.arange(total))
        order, pair = keyed & (1 << INDEX_BITS) - 1, keyed >> INDEX_BITS
        rank = np.empty(total, np.int64)
        rank[order] = np.cumsum(np.append(False, pair[1:] != pair[:-1]))
        depth *= 2
        if rank[order[-1]] == total - 1:
            break

    transform = symbols[order - 1]
    heads = np.flatnonzero(transform[1:] != transform[:-1]) + 1
    sample, other = order[heads], order[heads - 1]
    match = np.zeros(len(heads), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        left, right = sample + match, other + match
        inside = np.maximum(left, right) < total
        same = inside.copy()
        same[inside] = ranks[level][left[inside]] == ranks[level][right[inside]]
        match[same] += 1 << level
    # Every position's match with the suffix sorted before it, from the last sample on.
    ends = np.arange(total)
    ends[sample] += match
    before = np.maximum.accumulate(ends) - np.arange(total)
    longest = before.copy()
    longest[order[:-1]] = np.maximum(longest[order[:-1]], before[order[1:]])
    return longest, starts


def _names(docs: DataFrame, length: int) -> DataFrame:
    def scan(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for at in range(0, len(batch), 500):
                doc_ids, rows = batch.columns[0][at:at + 500].to_numpy(zero_copy_only=False), []
                for text in batch.columns[1][at:at + 500]:
                    rows.append(stretches(text.as_py(), length))
                columns = [np.concatenate(x) for x in zip(*rows)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0]), pa.array(np.repeat(doc_ids, [len(x[0]) for x in rows]), pa.int64()),
                     *(pa.array(x, pa.int64()) for x in columns[1:])], ["name", "doc_id", "start", "count", "lead", "whole"])

    return docs.where("doc_id is not null").mapInArrow(
        scan, "name bigint, doc_id bigint, start bigint, count bigint, lead bigint, whole bigint")


def _texts(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The texts of the stretches (name, doc_id, start, count, lead, crowded)."""
    lists = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("name", "start", "count", "lead", "crowded")).alias("of"))
    cut = F.substring(F.col("text"), (F.col("start") + 1).cast("int"), (F.col("count") + length - 1).cast("int"))
    return docs.join(lists, "doc_id").select("doc_id", "text", F.inline("of")).select(
        "name", "doc_id", "start", "count", "lead", "crowded", cut.alias("part"))


def _index(found, length: int):
    """Marked positions (doc_id, start, count) of one bucket of stretches, in indexes of whole names."""
    import pandas as pd

    found = found.sort_values("name", kind="stable")
    sizes = found.part.str.len().to_numpy() + 1
    last = np.append(found.name.to_numpy()[1:] != found.name.to_numpy()[:-1], True)
    marked, low, used, safe = [], 0, 0, 0
    cuts = []
    for i, size in enumerate(sizes):
        if used + size >= 1 << INDEX_BITS and safe > low:
            cuts.append((low, safe))
            low, used = safe, int(sizes[safe:i].sum())
        used += size
        if last[i]:
            safe = i + 1
    for low, high in [*cuts, (low, len(found))]:
        longest, starts = matching_statistics(list(found.part.iloc[low:high]))
        hit = np.append(np.append(0, (longest >= length).astype(np.int8)), 0)
        begin, end = np.flatnonzero(np.diff(hit) == 1), np.flatnonzero(np.diff(hit) == -1)
        row = np.searchsorted(starts, begin, "right") - 1
        marked.append(pd.DataFrame({"doc_id": found.doc_id.to_numpy()[low + row],
                                    "start": found.start.to_numpy()[low + row] + begin - starts[row], "count": end - begin}))
    return pd.concat(marked)


def _halves(crowded: DataFrame, length: int) -> DataFrame:
    """Two rows for a stretch: the strings that reach far to the left of the text they share, and those that reach far right.

    All strings of a stretch hold its core, `width` bytes from `before` on.
    With `spare` bytes beside the core, a string holds either half of them
    before it or half of them behind it. Either makes a longer core, named by its text.
    """
    spare = length - F.col("width")
    behind = F.ceil(spare / 2).cast("long")
    ahead = spare + 1 - behind
    none = F.lit(0).cast("long")
    first = F.greatest(none, F.col("before") + F.col("width") + ahead - length)
    left = F.struct(none.alias("low"), F.least(F.col("count") - 1, F.col("before") - behind).alias("high"),
                    (F.col("before") - behind).alias("core"), (F.col("width") + behind).alias("width"))
    right = F.struct(first.alias("low"), (F.col("count") - 1).alias("high"), F.col("before").alias("core"),
                     (F.col("width") + ahead).alias("width"))
    rows = crowded.select("doc_id", "start", "part", F.inline(F.array(left, right))).where("low <= high")
    return rows.select(
        F.xxhash64(F.substring("part", (F.col("core") + 1).cast("int"), F.col("width").cast("int"))).alias("name"),
        "doc_id", (F.col("start") + F.col("low")).alias("start"), (F.col("high") - F.col("low") + 1).alias("count"),
        (F.col("core") - F.col("low")).alias("before"), "width",
        F.substring("part", (F.col("low") + 1).cast("int"), (F.col("high") - F.col("low") + length).cast("int")).alias("part"))


def _divided(crowded: DataFrame, length: int, most_stretches: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Positions settled as equal stretches, and stretches in groups small enough for an index.

    Groups are divided by longer and longer cores. At the latest, a core is
    as long as a string; then all strings of the group are equal.
    """
    equal, small = [], []
    while not crowded.isEmpty():
        halves = stored(_halves(crowded, length), "stretch-halves")
        texts = stored(halves.groupBy("name", "part").agg(
            F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "count", "before", "width")).alias("one")), "distinct-halves")
        equal.append(halves.join(texts.where("n > 1").select("name", "part"), ["name", "part"], "left_semi").select(
            "doc_id", "start", "count"))
        names = texts.groupBy("name").agg(F.count("*").alias("texts")).where("texts > 1")
        rest = stored(texts.select("name", "one.*", "part").join(stored(names, "open-halves"), "name"), "open-stretches")
        small.append(rest.where(F.col("texts") <= most_stretches))
        crowded = rest.where(F.col("texts") > most_stretches)
    return equal, small


def repeated_strings(docs: DataFrame, length: int = LENGTH, most_stretches: int = MOST_STRETCHES) -> DataFrame:
    """(doc_id, start, count): `count` strings of `length` bytes from `start` on also start elsewhere.

    `docs` holds doc_id and the text as bytes.
    """
    everything = stored(_names(docs, length), "stretches")
    repeated = stored(everything.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name"), "names")
    candidates = stored(everything.join(repeated, "name", "left_semi"), "candidates")
    groups = stored(candidates.groupBy("name", "whole", "count").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "lead")).alias("first")), "distinct-stretches")
    equal = candidates.join(groups.where("n > 1").select("name", "whole", "count"), ["name", "whole", "count"], "left_semi")
    # A name with a single stretch text is settled; the others are compared with one copy of each text.
    names = groups.groupBy("name").agg(F.count("*").alias("texts")).where("texts > 1").select(
        "name", (F.col("texts") > most_stretches).alias("crowded"))
    wanted = groups.join(stored(names, "open-names"), "name").select("name", "first.*", "count", "crowded")
    parts = stored(_texts(docs, wanted, length), "stretch-texts")
    crowded = parts.where("crowded").select("doc_id", "start", "count", "part", F.col("lead").alias("before"),
                                            F.lit(GRAM).cast("long").alias("width"))
    settled, small = _divided(crowded, length, most_stretches)
    columns = ["name", "doc_id", "start", "part"]
    open_parts = reduce(DataFrame.unionByName, [x.select(columns) for x in (parts.where("not crowded"), *small)])
    size = open_parts.agg(F.coalesce(F.sum(F.octet_length("part")), F.lit(0))).first()[0]
    buckets = 1 + size // (1 << INDEX_BITS - 1)
    indexed = open_parts.groupBy(F.pmod(F.xxhash64("name"), F.lit(buckets))).applyInPandas(
        lambda found: _index(found, length), "doc_id bigint, start bigint, count bigint")
    return reduce(DataFrame.unionByName, [equal.select("doc_id", "start", "count"), indexed, *settled])


def remove_repeats(docs: DataFrame, length: int = LENGTH, most_stretches: int = MOST_STRETCHES) -> DataFrame:
    """Every row of (doc_id, text) without the bytes of repeated strings of `length` bytes.

    Returns doc_id, n_bytes, spans (the removed runs as start and end) and
    kept (the remaining bytes). Texts are judged as UTF-8 bytes and matches
    never cross documents. Null texts count as empty. A doc_id stands for one
    text: rows that repeat it are copies of each other. Rows without doc_id
    stay as they are; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    found = repeated_strings(docs, length, most_stretches).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", (F.col("start") + F.col("count") + length - 1).alias("end"))).alias("hits"))

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa

        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, hits in zip(batch.columns[1], batch.columns[2]):
                text, runs = text.as_py(), []
                for start, end in sorted((hit["start"], hit["end"]) for hit in hits.as_py() or ()):
                    if runs and start <= runs[-1]["end"]:
                        runs[-1]["end"] = max(end, runs[-1]["end"])
                    else:
                        runs.append({"start": start, "end": end})
                edges = [0, *(edge for run in runs for edge in (run["start"], run["end"])), len(text)]
                sizes.append(len(text))
                spans.append(runs)
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([batch.columns[0], pa.array(sizes, pa.int64()), pa.array(spans, span),
                                              pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    return docs.join(stored(found, "repeats"), "doc_id", "left").select("doc_id", "text", "hits").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary")

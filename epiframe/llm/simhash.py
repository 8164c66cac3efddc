"""Near-duplicate documents by SimHash fingerprints with pigeonring filtering.

A fingerprint of 64 bits is a ring of four segments. If two fingerprints
differ in at most d bits, then from some segment on, the differences of the
next 1, 2, 3 and 4 segments add up to at most 1/4, 2/4, 3/4 and 4/4 of d. For
d = 3 the first segment is therefore equal and the second differs in one bit
at most: 32 bits that serve as a join key. The rest of the chain is checked
on the pairs found, and the full distance last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.llm.components import connected_components
from epiframe.llm.storage import stored

SEGMENTS, WIDTH = 4, 16


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash over word shingles, repeats included; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()  # of bytes: ASCII letters and spaces only
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    else:
        shingles = [b" ".join(words)] if words else []
    hashes = np.fromiter((xxh64_intdigest(shingle, seed) for shingle in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 100_000):
        bits = np.unpackbits(hashes[at:at + 100_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed number) of every row of (doc_id, text)."""

    def scan(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.columns[1]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.columns[0], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text")
    return rows.mapInArrow(scan, "doc_id bigint, fingerprint bigint")


def _segment(value: Column, i: int) -> Column:
    return F.shiftrightunsigned(value, WIDTH * (i % SEGMENTS)).bitwiseAND(2 ** WIDTH - 1)


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b) of the ids of distinct fingerprints (id, fingerprint) at most `max_bits` apart."""
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be below {SEGMENTS}: the first segment of a chain must be equal")
    value = F.col("fingerprint")
    flips = [0] + [1 << bit for bit in range(WIDTH)] if 2 * max_bits >= SEGMENTS else [0]

    def keyed(changes: list[int]) -> DataFrame:
        keys = [F.struct(F.lit(i).alias("at"), (F.shiftleft(_segment(value, i), WIDTH) + _segment(value, i + 1).bitwiseXOR(
            change)).alias("key")) for i in range(SEGMENTS) for change in changes]
        return prints.select("id", "fingerprint", F.inline(F.array(*keys)))

    left, right = keyed(flips).alias("l"), keyed([0]).alias("r")
    pairs = left.join(right, ["at", "key"]).where("l.id < r.id").select(
        F.col("l.id").alias("a"), F.col("r.id").alias("b"), "at",
        F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint")).alias("differ"))
    unseen = F.element_at(F.array(*[_segment(F.col("differ"), i + 3) for i in range(SEGMENTS)]), F.col("at") + 1)
    chain = F.bit_count("differ") - F.bit_count(unseen) <= 3 * max_bits // SEGMENTS
    return pairs.where(chain).where(F.bit_count("differ") <= max_bits).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of (doc_id, text).

    component_id is the smallest doc_id that can be reached over fingerprints
    that lie at most `max_bits` apart. Equal fingerprints are compared once.
    Null and empty texts have fingerprint 0 and are linked like any other;
    repeated rows share their answer; other columns are ignored.
    """
    found = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    components = connected_components(close_pairs(distinct, max_bits))
    labelled = stored(distinct.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")), "fingerprint-components")
    return found.join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")

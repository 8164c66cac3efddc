"""Token-id files: frequency-ranked ids in a byte-aligned variable-length code.

Ids are replaced by their frequency rank over the whole corpus, so common
tokens take one byte. The lengths of four values share one control byte; the
control bytes and the data bytes of a document are kept apart, which lets
numpy decode a whole document with table lookups. A dataset is a folder with

    ranks/   rank, id, uses          one row per id that occurs
    shards/  shard, doc_id, shard_start, n_tokens, control, data

where shards, and documents in them, ascend by doc_id. Both are Parquet, so
that any store that Spark can write serves, and lost tasks are redone.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.llm.byte_pairs import encoder, slices
from epiframe.llm.storage import stored

# Bytes (1 to 4) of each of the four values that a control byte describes, two bits a value.
LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], dtype=np.uint32)

ROWS_PER_COUNT = 50  # documents whose ids are counted together
CHARACTERS_PER_CALL = 4_000_000  # encoded together
KNOWN_UNITS = 1_000_000  # words that an encoder remembers


def encode_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit values."""
    values = values.astype("<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, dtype=np.uint8)
    codes[:len(values)] = extra
    control = (codes.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_values(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The `count` values that encode_values() wrote."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    at = np.cumsum(lengths) - lengths
    raw = np.frombuffer(data + b"\0\0\0", np.uint8).astype(np.uint32)
    return (raw[at] | raw[at + 1] << 8 | raw[at + 2] << 16 | raw[at + 3] << 24) & MASKS[lengths]


def _tokenized(docs: DataFrame, path: str, end_id: int, kind: str) -> DataFrame:
    end = int(end_id).to_bytes(4, "little")

    def tokenize(batches: Iterator) -> Iterator:
        import pyarrow as pa

        encode = encoder(path).encode
        for batch in batches:
            doc_ids, texts = batch.columns[0], batch.columns[1].to_pylist()
            for low, high in slices(texts, CHARACTERS_PER_CALL):
                ids = [np.frombuffer(x + end, "<u4").astype(kind).tobytes() for x in encode(texts[low:high], KNOWN_UNITS)]
                yield pa.RecordBatch.from_arrays([doc_ids[low:high], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text")
    return rows.mapInArrow(tokenize, "doc_id bigint, ids binary")


def _uses(tokens: DataFrame, kind: str) -> DataFrame:
    """How often each id occurs in the corpus."""

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), ROWS_PER_COUNT):
                ids = b"".join(batch.columns[0][at:at + ROWS_PER_COUNT].to_pylist())
                found = np.bincount(np.frombuffer(ids, kind))
                if len(found) > len(total):
                    total = np.pad(total, (0, len(found) - len(total)))
                total[:len(found)] += found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids])], ["id", "uses"])

    return tokens.select("ids").mapInArrow(count, "id bigint, uses bigint").groupBy("id").agg(F.sum("uses").alias("uses"))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = 0) -> None:
    """Write the ids of every document of (doc_id, text), each followed by `end_id`.

    Null and empty texts hold the end id alone; documents that share a doc_id
    are all kept, side by side; other columns are ignored; an empty table
    gives a dataset without documents. The ranks are as many as the tokenizer
    has ids at most, so they are broadcast to the tasks.
    """
    spark = docs.sparkSession
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    kind = "<u2" if max(encoder(tokenizer_path).size, end_id) < 2 ** 16 else "<u4"  # of the ids kept in between
    tokens = stored(_tokenized(docs, tokenizer_path, end_id, kind), "token-ids")
    ranks = sorted(((row.id, row.uses) for row in _uses(tokens, kind).collect()), key=lambda x: (-x[1], x[0]))
    spark.createDataFrame([(rank, *x) for rank, x in enumerate(ranks)], "rank int, id bigint, uses bigint") \
        .coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(max((id_ for id_, _ in ranks), default=0) + 1, dtype="<u4")
    rank_of[[id_ for id_, _ in ranks]] = np.arange(len(ranks))
    shared = spark.sparkContext.broadcast(rank_of)

    def code(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.columns[0].to_pylist(), batch.columns[1]):
                values = shared.value[np.frombuffer(ids.as_buffer(), kind)]
                rows.append((shard, doc_id, start, len(values), *encode_values(values)))
                start += len(values)
            types = [pa.int32(), *[pa.int64()] * 3, pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)],
                                             ["shard", "doc_id", "shard_start", "n_tokens", "control", "data"])

    (tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(code, "shard int, doc_id bigint, shard_start bigint, n_tokens bigint, control binary, data binary")
     .write.option("compression", "zstd").parquet(f"{path}/shards"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it),
    n_tokens and tokens (its ids as little-endian unsigned 32-bit integers)."""
    rows = spark.read.parquet(f"{path}/ranks").collect()
    id_of = np.zeros(len(rows), dtype="<u4")
    id_of[[row["rank"] for row in rows]] = [row["id"] for row in rows]
    shared = spark.sparkContext.broadcast(id_of)

    def decode(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            shard, doc_id, start, count, control, data = batch.columns
            ids = [shared.value[decode_values(c.as_py(), d.as_py(), n.as_py())].tobytes()
                   for c, d, n in zip(control, data, count)]
            yield pa.RecordBatch.from_arrays([shard, doc_id, start, count, pa.array(ids, pa.binary())],
                                             ["shard", "doc_id", "shard_start", "n_tokens", "tokens"])

    shards = spark.read.parquet(f"{path}/shards")
    # One row per shard: as many as the write had tasks.
    before = shards.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    decoded = shards.select("shard", "doc_id", "shard_start", "n_tokens", "control", "data").mapInArrow(
        decode, "shard int, doc_id bigint, shard_start bigint, n_tokens bigint, tokens binary")
    return decoded.join(F.broadcast(before), "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "tokens")

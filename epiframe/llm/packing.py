"""Pack tokenized documents into training sequences of a fixed capacity.

Bounded-space online best-fit: each task keeps a fixed number of sequences
open. A bitset keyed by free space holds one bit for every free space that
some open sequence has, so the tightest sequence that still takes a piece is
found with one shift. When too many are open, the fullest closes first.
Pieces are placed as they are read, longest first within each slice of the
input, and only their lengths stay in memory.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame

from epiframe.llm.byte_pairs import encoder, forget_encoders, slices

OPEN_SEQUENCES = 4096
SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, sequence_id bigint, offset bigint, tokens binary"


class OpenSequences:
    """The open sequences of one task, by free space."""

    def __init__(self, capacity: int, limit: int = OPEN_SEQUENCES, first_id: int = 0):
        self._capacity, self._limit = capacity, limit
        self._with_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._bits = self._count = 0
        self._next_id = first_id

    def _take(self, space: int) -> int:
        sequence = self._with_space[space].pop()
        if not self._with_space[space]:
            self._bits ^= 1 << space
        self._count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece, and the piece's offset in it."""
        fitting = self._bits >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self._capacity, self._next_id
            self._next_id += 1
        left = space - length
        if left:
            self._with_space[left].append(sequence)
            self._bits |= 1 << left
            self._count += 1
            if self._count > self._limit:
                self._take((self._bits & -self._bits).bit_length() - 1)
        return sequence, self._capacity - space


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; a remainder comes first."""
    if length <= capacity:
        return [(0, length)]
    first = length % capacity
    return [(0, first)] * bool(first) + [(at, capacity) for at in range(first, length, capacity)]


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048, end_id: int = 0,
                   open_sequences: int = OPEN_SEQUENCES, keep_encoder: bool = True) -> DataFrame:
    """Pack every document of (doc_id, text) and return one row per piece.

    A document is its token ids followed by `end_id`; only documents longer
    than `capacity` are cut, into full pieces with the remainder first.
    `offset` is the piece's place in its sequence, without gaps, and `tokens`
    holds its ids as little-endian unsigned 32-bit integers. Null and empty
    texts become a piece with the end id alone; repeated rows are packed
    separately; other columns are ignored; an empty table gives no rows.
    Without a path, the byte-level tokenizer in TOKENIZER_DIR is used. Its
    encoder stays in memory for later tasks unless `keep_encoder` is false,
    which is slower and leaves the memory to the stages that follow.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    end = int(end_id).to_bytes(4, "little")

    def pack(batches: Iterator) -> Iterator:
        import pyarrow as pa

        encode = encoder(path).encode
        packed = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 36)
        for batch in batches:
            doc_ids, texts = (column.to_pylist() for column in batch.columns)
            for low, high in slices(texts):
                pieces = [(doc_id, i, start, length, ids)
                          for doc_id, ids in zip(doc_ids[low:high], (x + end for x in encode(texts[low:high])))
                          for i, (start, length) in enumerate(cut(len(ids) // 4, capacity))]
                pieces.sort(key=lambda piece: -piece[3])
                rows = [(doc_id, i, start, length, *packed.place(length), ids[4 * start:4 * (start + length)])
                        for doc_id, i, start, length, ids in pieces]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)
        if not keep_encoder:
            del encode
            forget_encoders()

    import pyarrow as pa

    names = [field.split()[0] for field in SCHEMA.split(", ")]
    types = [pa.int64(), pa.int32(), *[pa.int64()] * 4, pa.binary()]
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(pack, SCHEMA)

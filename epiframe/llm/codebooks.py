"""Compress vectors to one byte-sized code per part, with an index over the code entries.

Vectors are cut into equal parts; each part position has its own codebook,
fitted by k-means in whole numbers. The nearest entry is found with a
geometric near-neighbour access tree: a node picks some entries as split
points, gives the others to the nearest of them, and stores for every split
point the range of its distances to every child. From a query's distances to
the split points follows which children can't hold a nearer entry; those are
left out with all that lies below them. A child is left out only if all its
entries are strictly farther, with room for the rounding of the distances, and
every distance that decides is compared as an exact whole number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.llm.storage import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SPLITS = 8
LEAF = 8
LARGEST = 2 ** 24  # of a whole-number component: squared distances then fit 64 bits for up to 8,192 dimensions


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, x) with x = floor(scale * component), for the rows that have a vector.

    Vectors that are null or empty, or hold a null or non-finite component, are left out.
    """
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                          F.col("embedding").cast("array<double>").alias("vector")).where((F.size("vector") > 0) & finite).select(
        "vec_id", "label", F.transform("vector", _floor(scale)).alias("x"))


def _floor(scale: int):
    def floor(component: Column) -> Column:
        return F.floor(component * scale)
    return floor


def matrix(column, size: int) -> np.ndarray:
    """An Arrow column of equally long lists as rows of a matrix."""
    lengths = np.diff(column.offsets.to_numpy())
    if (lengths != size).any():
        raise ValueError(f"vectors of {size} components expected, found one of {lengths[lengths != size][0]}")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def squares(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two whole-number matrices."""
    return ((left[:, None] - right) ** 2).sum(axis=2)


class EntryTree:
    """Nearest entry of a codebook; ties go to the lower index."""

    def __init__(self, entries: np.ndarray, index: np.ndarray | None = None):
        index = np.arange(len(entries)) if index is None else index
        self._children = []
        if len(index) <= LEAF:
            self._points, self._index = entries[index], index
            return
        chosen = [0]  # then always the entry farthest from those chosen
        nearest = squares(entries[index], entries[index[:1]])[:, 0]
        while len(chosen) < SPLITS and nearest.max() > 0:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, squares(entries[index], entries[index[chosen[-1:]]])[:, 0])
        self._index, others = index[chosen], np.delete(index, chosen)
        self._points = entries[self._index]
        if len(chosen) == 1:  # all entries are equal: the lowest index stands for them
            return
        distances = squares(entries[others], self._points)
        home = distances.argmin(axis=1)
        for split in np.unique(home):
            reach = np.sqrt(distances[home == split])
            self._children.append((reach.min(axis=0), reach.max(axis=0), EntryTree(entries, others[home == split])))

    def search(self, queries: np.ndarray, error: np.ndarray, found: np.ndarray, rows: np.ndarray) -> int:
        """Lower `error` and `found` of the given rows where this node knows better; returns the distances taken."""
        distances = squares(queries[rows], self._points)
        for place, entry in enumerate(self._index):
            own = distances[:, place]
            better = (own < error[rows]) | (own == error[rows]) & (entry < found[rows])
            error[rows[better]], found[rows[better]] = own[better], entry
        taken, away = distances.size, np.sqrt(distances)
        for low, high, child in self._children:
            # An entry of the child is at least this far away; equally far ones may still have a lower index.
            least = np.maximum(low - away, away - high).max(axis=1)
            room = 1e-12 * (away.max(axis=1) + high.max())
            left = rows[least - room <= np.sqrt(error[rows])]
            if len(left):
                taken += child.search(queries, error, found, left)
        return taken

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every query and its squared distance."""
        error, found = np.full(len(queries), np.iinfo(np.int64).max), np.full(len(queries), np.iinfo(np.int64).max)
        self.search(queries, error, found, np.arange(len(queries)))
        return found, error


def _refined(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry replaced by the floor of the mean of the parts nearest to it."""
    parts, entries, width = books.shape

    def add(batches: Iterator) -> Iterator:
        import pyarrow as pa

        trees = [EntryTree(book) for book in books]
        sums, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            values = matrix(batch.column(0), parts * width).reshape(-1, parts, width)
            for part, tree in enumerate(trees):
                found, _ = tree.nearest(values[:, part])
                np.add.at(sums[part], found, values[:, part])
                counts[part] += np.bincount(found, minlength=entries)
        place = np.arange(books.size)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()), pa.array(np.repeat(counts.ravel(), width))],
                                         ["place", "total", "uses"])

    new = books.copy().ravel()
    sums = rows.select("x").mapInArrow(add, "place bigint, total bigint, uses bigint").groupBy("place").agg(
        F.sum(F.col("total").cast("decimal(20,0)")).alias("total"), F.sum("uses").alias("uses"))
    for row in sums.where("uses > 0").collect():  # one row per component of the codebooks
        new[row["place"]] = int(row["total"]) // row["uses"]
    return new.reshape(books.shape)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Code every row of (vec_id, embedding, label) that has a vector of finite components.

    Components become floor(256 * component). A codebook starts as that part
    of the vectors with the `entries` smallest vec_ids (of repeated ids, the
    smaller vectors first; a small table gives fewer entries). Returns vec_id,
    code (two hex digits per part), error (squared distances to the entries
    used), label_error (that error over all rows with the label, null being
    one too) and codebooks_sha256. Repeated rows are coded each; other columns
    are ignored; an empty table gives no rows. The vectors must have one
    length that `parts` divides and components within 65,536.
    """
    rows = stored(whole_vectors(vectors), "whole-vectors")
    first = rows.orderBy("vec_id", "x").limit(entries).select("x").collect()
    output = "vec_id bigint, label {}, code string, error bigint, codebooks_sha256 string".format(
        rows.schema["label"].dataType.simpleString())
    if not first:
        return rows.sparkSession.createDataFrame([], output).select(
            "vec_id", "code", "error", F.col("error").alias("label_error"), "codebooks_sha256")
    size, largest = len(first[0]["x"]), rows.agg(F.max(F.array_max(F.transform("x", F.abs)))).first()[0]
    if size % parts or largest > LARGEST:
        raise ValueError(f"{size} components up to {largest} can't be coded in {parts} parts")
    books = np.array([row["x"] for row in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _refined(rows, books)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def assign(batches: Iterator) -> Iterator:
        import pyarrow as pa

        trees = [EntryTree(book) for book in books]
        for batch in batches:
            values = matrix(batch.column(2), size).reshape(len(batch), parts, -1)
            found = [tree.nearest(values[:, part]) for part, tree in enumerate(trees)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([code.tobytes().hex() for code in codes], pa.string()),
                 pa.array(sum(error for _, error in found)), pa.array([digest] * len(batch), pa.string())],
                ["vec_id", "label", "code", "error", "codebooks_sha256"])

    coded = stored(rows.select("vec_id", "label", "x").mapInArrow(assign, output), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256")

"""Near-duplicate embeddings by spherical k-means cells.

Equal vectors are merged first. Every remaining vector has a home cell, that
of its nearest centroid, and also visits the cells across whose border a
near-duplicate may lie. In each cell, blocks of home vectors are multiplied
with blocks of all vectors present, so every link of a vector is found once,
in its own home cell.

For unit vectors with cosine c or more, the distance is at most
r = sqrt(2 - 2c). A vector x can have a partner at home in cell k only if
x.home - x.k <= r * |home - k|. That whole bound is searched by default; a
smaller `reach` searches a part of it, which is faster and may miss links of
vectors that vary in few directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.llm.components import connected_components
from epiframe.llm.storage import stored

CELL_ROWS = 2000
BLOCK_ROWS = 2000
MAX_DOUBLINGS = 12  # at most 4,096 cells to a label
SAMPLE_ROWS = 20_000
REACH = 1.0


def is_comparable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, safe for very large and very small components."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, passes: int = 15) -> np.ndarray:
    """Unit centroids of unit vectors; the start is spread evenly over the rows given."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, cells).astype(int)].copy()
    for _ in range(passes):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(lengths > 0, sums / np.maximum(lengths, 1e-300), centroids)
    return centroids


def linked(left: np.ndarray, right: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray, copies: np.ndarray,
           threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of the left rows, and for the rows of each side the smallest id that their links reach."""
    close = left @ right.T >= threshold
    same = left_ids[:, None] == right_ids
    links = np.where(close & ~same, copies, 0).sum(axis=1)
    close |= same
    far = np.iinfo(np.int64).max
    left_root, right_root = left_ids.copy(), right_ids.copy()
    while True:
        new_left = np.minimum(left_root, np.where(close, right_root, far).min(axis=1))
        new_right = np.minimum(right_root, np.where(close, new_left[:, None], far).min(axis=0))
        if (new_left == left_root).all() and (new_right == right_root).all():
            return links, left_root, right_root
        left_root, right_root = new_left, new_right


def _with_grids(classes: DataFrame, cell_rows: int) -> tuple[DataFrame, list[int]]:
    """Add `grid`, how often one cell is doubled to suit the label's size; also returns the grids above 0.

    Only the most frequent vector length gets cells; others have grid 0, a single cell.
    """
    usual = classes.groupBy("dim").count().orderBy(F.desc("count"), "dim").first()
    sizes = classes.groupBy("label", "dim").agg(F.count("*").alias("n"))
    wanted = F.ceil(F.log2(F.col("n") / cell_rows)).cast("int")
    grid = F.when(F.col("dim") == (usual["dim"] if usual else 0), F.greatest(F.lit(0), F.least(F.lit(MAX_DOUBLINGS), wanted)))
    grids = stored(sizes.select("label", "dim", F.coalesce(grid, F.lit(0)).alias("grid")), "label-grids")
    found = [row["grid"] for row in grids.where("grid > 0").select("grid").distinct().collect()]
    return classes.join(grids, ["label", "dim"]), found


def _placed(classes: DataFrame, reach: float, threshold: float, cell_rows: int, sample_rows: int) -> DataFrame:
    """Each vector in its home cell and in those it visits.

    Labels of like size share a grid of cells, fitted on a sample of their vectors.
    """
    gridded, grids = _with_grids(classes, cell_rows)
    fitted = {}
    for grid in grids:
        sample = gridded.where(F.col("grid") == grid).orderBy(F.xxhash64("id")).limit(sample_rows).select("vector").collect()
        start = unit(np.array([row["vector"] for row in sample], dtype=float))
        fitted[grid] = spherical_kmeans(start, min(2 ** grid, len(start)))
    centroids = classes.sparkSession.sparkContext.broadcast(fitted)
    margin = reach * np.sqrt(2 - 2 * threshold)

    def place(batches: Iterator) -> Iterator:
        import pyarrow as pa

        apart = {grid: np.linalg.norm(x[:, None] - x, axis=2) for grid, x in centroids.value.items()}
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                of = part["grid"].to_numpy()
                rows, cells, homes = [], [], []
                for grid in np.unique(of):
                    found = np.flatnonzero(of == grid)
                    if grid in apart:
                        values = np.array(part["vector"].take(pa.array(found)).to_pylist(), dtype=float)
                        near = unit(values) @ centroids.value[grid].T
                        home = near.argmax(axis=1)
                        visits = near.max(axis=1, keepdims=True) - near <= margin * apart[grid][home] + 1e-12
                        row, cell = np.nonzero(visits)
                    else:
                        row = np.arange(len(found))
                        home = cell = np.zeros(len(found), dtype=int)
                    rows.append(found[row]), cells.append(cell), homes.append(cell == home[row])
                taken = part.take(pa.array(np.concatenate(rows))).select(["label", "dim", "vector", "id", "copies"])
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(np.concatenate(cells), pa.int32()), pa.array(np.concatenate(homes))],
                    [*taken.schema.names, "cell", "home"])

    return gridded.mapInArrow(place, "label string, dim int, vector array<double>, id bigint, copies bigint, "
                                     "cell int, home boolean")


def near_vectors(vectors: DataFrame, threshold: float = 0.98, reach: float = REACH, cell_rows: int = CELL_ROWS,
                 block_rows: int = BLOCK_ROWS, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Links between the rows of (vec_id, embedding, label) with equal labels.

    Returns for every row vec_id, n_links (other rows with a cosine of
    `threshold` or more), component_id (the smallest vec_id that links reach)
    and kept (whether it represents its component). Rows with a null label or
    a vector without direction link with nothing; vectors of different
    lengths never link; an empty table gives no rows. Each label gets cells for
    its own size, about `cell_rows` vectors each. The centroids of labels of like size are fitted
    on `sample_rows` vectors; every vector is searched. The search is exact
    unless `reach` is below 1; none below the threshold is reported.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.withColumn("vector", F.when(F.col("label").isNotNull() & is_comparable(F.col("vector")), F.col("vector")))
    classes = stored(rows.where("vector is not null").groupBy("label", "vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")).select(
        "label", F.size("vector").alias("dim"), "vector", "id", "copies"), "distinct-vectors")
    placed = stored(_placed(classes, reach, threshold, cell_rows, sample_rows), "vector-cells")

    group = ["label", "dim", "cell"]
    blocks = placed.groupBy(group).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    members = placed.join(blocks, group).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = members.where("home").withColumn("side", F.lit("home")).select("*", F.col("own").alias("row"), others.alias("col"))
    right = members.withColumn("side", F.lit("all")).select("*", F.col("own").alias("col"), others.alias("row"))

    def compare(found):
        import pandas as pd

        home, present = found[found.side == "home"], found[found.side == "all"]
        if home.empty or present.empty:
            return pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")
        sides = [unit(np.stack(side.vector.to_numpy())) for side in (home, present)]
        links, *roots = linked(*sides, home.id.to_numpy(), present.id.to_numpy(), present.copies.to_numpy(), threshold)
        return pd.concat([pd.DataFrame({"id": home.id.to_numpy(), "links": links, "root": roots[0]}),
                          pd.DataFrame({"id": present.id.to_numpy(), "links": 0, "root": roots[1]})])

    compared = stored(left.unionByName(right).groupBy(*group, "row", "col").applyInPandas(
        compare, "id bigint, links bigint, root bigint").where("links > 0 or id != root"), "vector-links")
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(compared.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    answers = stored(classes.join(links, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")), "vector-answers")
    component_id = F.coalesce("component_id", "vec_id")
    return rows.join(answers, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"))

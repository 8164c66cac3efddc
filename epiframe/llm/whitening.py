"""Whitened leading components of embeddings, by the Jacobi-Davidson method.

The covariance of the vectors is never formed. All that the method asks of the
data is the product of the centred vectors with a few directions at once,
which is one pass over the table whose result has the size of the directions.

The wanted eigenvectors are approximated in a small subspace
(Rayleigh-Ritz). For each approximation that isn't exact yet, a correction
orthogonal to it is sought by a few steps of MINRES on the projected
equations, and joins the subspace. Pairs whose residual has reached double
precision are locked, and the search goes on orthogonally to them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.codebooks import matrix, whole_vectors
from epiframe.llm.storage import stored

COMPONENTS = 4
GUARD = 2  # pairs found beyond the wanted ones, so that none of these is passed over for a close smaller one
INNER_STEPS = 6
LARGEST_SUBSPACE = 40
TOLERANCE = 1e-13  # of a residual, relative to the largest eigenvalue
MOST_STEPS = 300
FILE_ROWS = 50_000
NO_VARIANCE = 1e-10  # eigenvalues below this share of the largest are rounding errors


def minres(product: Callable, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions x of product(x) = right, column by column, for a symmetric product."""
    tiny = np.finfo(float).tiny
    size = np.linalg.norm(right, axis=0)
    left, solution = size.copy(), np.zeros_like(right)
    old, new = np.zeros_like(right), right / np.maximum(size, tiny)
    older_direction = old_direction = np.zeros_like(right)
    cosine = old_cosine = np.ones_like(size)
    sine = old_sine = beta = np.zeros_like(size)
    for _ in range(steps):
        following = product(new) - beta * old
        alpha = (new * following).sum(axis=0)
        following = following - alpha * new
        next_beta = np.linalg.norm(following, axis=0)
        plain = cosine * alpha - old_cosine * sine * beta
        first = np.maximum(np.hypot(plain, next_beta), tiny)
        second, third = sine * alpha + old_cosine * cosine * beta, old_sine * beta
        direction = (new - third * older_direction - second * old_direction) / first
        old_cosine, cosine, old_sine, sine = cosine, plain / first, sine, next_beta / first
        solution = solution + cosine * left * direction
        left = -sine * left
        older_direction, old_direction = old_direction, direction
        old, new, beta = new, following / np.maximum(next_beta, tiny), next_beta
        if (np.abs(left) <= 1e-3 * size).all():
            break
    return solution


def _orthonormal(vectors: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """Orthonormal directions of the vectors' span outside the bases, however short the vectors are."""
    for _ in range(3):
        lengths = np.linalg.norm(vectors, axis=0)
        vectors = vectors[:, lengths > 0] / lengths[lengths > 0]
        for basis in bases:
            vectors = vectors - basis @ (basis.T @ vectors)
        left, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
        vectors = left[:, sizes > 1e-10]
    return vectors


def leading_pairs(product: Callable, size: int, wanted: int, tolerance: float = TOLERANCE, inner_steps: int = INNER_STEPS,
                  largest_subspace: int = LARGEST_SUBSPACE) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns.

    `product` multiplies a symmetric positive semidefinite matrix of `size` rows with a block of columns.
    """
    sought = min(size, wanted + GUARD)
    locked, values = np.zeros((size, 0)), []
    basis = _orthonormal(np.random.default_rng(1).normal(size=(size, min(size, 2 * sought))))
    image = product(basis)
    scale = 0.0
    for _ in range(MOST_STEPS):
        small = basis.T @ image
        found, turn = np.linalg.eigh((small + small.T) / 2)
        found, turn = found[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        scale = max(scale, found[0])
        block = min(sought - len(values), len(found))
        residual = image[:, :block] - found[:block] * basis[:, :block]
        residual = residual - locked @ (locked.T @ residual)
        exact = np.linalg.norm(residual, axis=0) <= tolerance * scale
        if not exact[0]:
            exact[:] = False  # pairs are locked from the largest on
        done = int(np.argmin(exact)) if not exact.all() else block
        locked, values = np.hstack([locked, basis[:, :done]]), values + found[:done].tolist()
        basis, image, found = basis[:, done:], image[:, done:], found[done:]
        if len(values) == sought or not basis.shape[1] and locked.shape[1] == size:
            order = np.argsort(values)[::-1][:wanted]
            return np.array(values)[order], locked[:, order]
        residual, shift = residual[:, done:], found[:block - done]
        near = np.hstack([locked, basis[:, :block - done]])
        if basis.shape[1] + residual.shape[1] > largest_subspace:
            keep = max(2 * sought, largest_subspace // 2)
            basis = _orthonormal(basis[:, :keep], locked)
            image = product(basis)  # afresh, as rounding errors add up in the turned one

        def projected(columns: np.ndarray) -> np.ndarray:
            columns = columns - near @ (near.T @ columns)
            columns = product(columns) - shift * columns
            return columns - near @ (near.T @ columns)

        added = _orthonormal(minres(projected, near @ (near.T @ residual) - residual, inner_steps), locked, basis)
        if not added.shape[1]:  # the corrections lie in the subspace already
            added = _orthonormal(np.random.default_rng(basis.shape[1]).normal(size=(size, sought)), locked, basis)
        basis, image = np.hstack([basis, added]), np.hstack([image, product(added)])
    raise ArithmeticError(f"{len(values)} of {sought} eigenpairs reached a residual of {tolerance} in {MOST_STEPS} steps")


def _moments(fit: DataFrame, size: int) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each dimension."""

    def add(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(matrix(batch.column(0), size).sum(axis=0)),
                                              pa.array(np.full(size, len(batch)))], ["place", "total", "n"])

    rows = fit.select("x").mapInArrow(add, "place bigint, total bigint, n bigint").groupBy("place").agg(
        F.sum(F.col("total").cast("decimal(20,0)")).alias("total"), F.sum("n").alias("n")).orderBy("place").collect()
    return rows[0]["n"], [int(row["total"]) for row in rows]


def _products(fit: DataFrame, mean: np.ndarray, n: int) -> Callable:
    """The covariance times a block of columns, by one pass over the vectors."""

    def product(columns: np.ndarray) -> np.ndarray:
        def multiply(batches: Iterator) -> Iterator:
            import pyarrow as pa

            total = np.zeros(columns.shape)
            for batch in batches:
                centred = matrix(batch.column(0), len(mean)) - mean
                total += centred.T @ (centred @ columns)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

        rows = fit.select("x").mapInArrow(multiply, "place bigint, total double").groupBy("place").agg(F.sum("total").alias("total"))
        result = np.zeros(columns.size)
        for place, total in rows.collect():  # as many as the block has values
            result[place] = total
        return result.reshape(columns.shape) / n

    return product


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened leading components of every row of (vec_id, embedding) with finite components.

    Components become whole numbers, floor(256 * component). The covariance is
    that of the distinct vectors, so copies don't weigh more. Returns for each
    row and component, numbered from 1 by falling variance: vec_id, component,
    n (distinct vectors), deviation (the squared distance of n times the vector
    from the sum of all; null if it exceeds 64 bits), whitened (null if the
    vectors don't vary in that direction), explained (its share of the
    variance) and identity_error (how far the whitened covariance is from the
    identity). Repeated rows are returned each; other columns are ignored; an
    empty table gives no rows. All vectors must have one length.
    """
    rows = stored(whole_vectors(vectors.select("*", F.lit(None).alias("label")) if "label" not in vectors.columns else vectors)
                  .select("vec_id", "x"), "whole-vectors")
    output = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    first = rows.select(F.size("x")).first()
    if first is None:
        return rows.sparkSession.createDataFrame([], output)
    # Every task of a pass returns a whole block of sums, so small tables are kept in few files.
    files, size = 1 + rows.count() // FILE_ROWS, first[0]
    fit = stored(rows.select("x").distinct().coalesce(files), "distinct-vectors")
    n, sums = _moments(fit, size)
    mean = np.array([total / n for total in sums])
    product = _products(fit, mean, n)
    values, axes = leading_pairs(product, size, min(components, size))
    varies = values > NO_VARIANCE * max(values[0], 0)
    scaled = axes[:, varies] / np.sqrt(values[varies])
    covariance = scaled.T @ product(scaled) if varies.any() else np.zeros((0, 0))
    error = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
    squared = fit.select(F.aggregate(F.zip_with("x", F.array(*map(F.lit, mean.tolist())), lambda x, m: (x - m) * (x - m)),
                                     F.lit(0.0), lambda a, b: a + b).alias("s")).agg(F.sum("s")).first()[0]
    explained = np.where(varies, values, 0) / (squared / n or 1)

    def project(batches: Iterator) -> Iterator:
        import pyarrow as pa

        exact = np.array(sums, object if max(map(abs, sums)) > 2 ** 62 else np.int64)
        for batch in batches:
            x = matrix(batch.column(1), size)
            bound = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
            apart = (n * x.astype(object) if bound ** 2 * size >= 2 ** 63 else n * x) - exact
            deviation = [value if value < 2 ** 63 else None for value in (apart ** 2).sum(axis=1).tolist()]
            whitened = np.full((len(x), len(values)), np.nan)
            whitened[:, varies] = (x - mean) @ scaled
            count = len(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), count), pa.int64()),
                 pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32()), pa.array(np.full(len(x) * count, n)),
                 pa.array([value for value in deviation for _ in range(count)], pa.int64()),
                 pa.array(whitened.ravel(), from_pandas=True), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(len(x) * count, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, output)

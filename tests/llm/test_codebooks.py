"""Vector codes and whitening against plain numpy. All vectors are made up for the tests."""

import hashlib

import numpy as np
import pytest

from epiframe.llm.codebooks import EntryTree, compress_vectors, squares
from epiframe.llm.whitening import leading_pairs, whiten

SCHEMA = "vec_id long, embedding array<double>, label string, x string, code int"
BAD = [None, [], [None] * 32, [float("nan")] * 32, [float("inf")] + [0.0] * 31]


def table(spark, vectors, first=0):
    rows = [(first + i, None if v is None else [x if x is None else float(x) for x in v], ["a", "b", None][i % 3], "clash", 1)
            for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("spread", [2, 3, 50, 10_000])
def test_tree_finds_the_lowest_of_the_nearest_entries(spread):
    rng = np.random.default_rng(spread)
    entries, queries = rng.integers(-spread, spread, (64, 3)), rng.integers(-spread, spread, (3000, 3))
    found, error = EntryTree(entries).nearest(queries)
    every = squares(queries, entries)
    assert (found == every.argmin(axis=1)).all() and (error == every.min(axis=1)).all()


def test_tree_leaves_out_subtrees():
    rng = np.random.default_rng(5)
    centres = rng.integers(-10_000, 10_000, (8, 4))
    entries = (centres[:, None] + rng.integers(-50, 50, (8, 8, 4))).reshape(64, 4)
    queries = centres[rng.integers(0, 8, 1000)] + rng.integers(-50, 50, (1000, 4))
    error, found = np.full((2, 1000), np.iinfo(np.int64).max)
    assert EntryTree(entries).search(queries, error, found, np.arange(1000)) < 20 * 1000


def expected_codes(rows, parts=16, size=64, rounds=2):
    rows = sorted(rows, key=lambda row: (row[0], row[1].tolist()))
    x = np.array([row[1] for row in rows]).reshape(len(rows), parts, -1)
    books = x[:size].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        distances = [squares(x[:, part], books[part]) for part in range(parts)]
        codes = np.stack([d.argmin(axis=1) for d in distances], axis=1)
        for part in range(parts if not last else 0):
            for entry in set(codes[:, part]):
                near = x[codes[:, part] == entry, part]
                books[part, entry] = [int(total) // len(near) for total in near.sum(axis=0)]
    error = sum(d.min(axis=1) for d in distances)
    totals = {label: sum(int(e) for e, row in zip(error, rows) if row[2] == label) for label in {row[2] for row in rows}}
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return sorted((row[0], bytes(code.tolist()).hex(), int(e), totals[row[2]], digest) for row, code, e in zip(rows, codes, error))


@pytest.mark.parametrize("count", [5, 300])
def test_codes_equal_plain_kmeans(spark, count):
    rng = np.random.default_rng(count)
    vectors = [*rng.normal(size=(count, 32)).round(2), *[[0.25] * 32] * 3, [0.0] * 32]
    docs = table(spark, [*vectors, *BAD])
    docs = docs.unionByName(docs.where("vec_id = 2"))  # a repeated row
    rows = [(i, np.floor(256 * np.array(v)).astype(int), ["a", "b", None][i % 3]) for i, v in enumerate(vectors)]
    assert sorted(map(tuple, compress_vectors(docs).collect())) == expected_codes([*rows, rows[2]])


def test_vectors_that_cannot_be_coded(spark):
    assert compress_vectors(table(spark, BAD)).collect() == []
    with pytest.raises(ValueError, match="16 parts"):
        compress_vectors(table(spark, [[1.0] * 10]))


def test_leading_pairs_of_close_eigenvalues():
    values = np.array([5.0, 5.0 - 1e-6, 5.0 - 2e-6, 4.0, *np.linspace(3.9, 0, 76)])
    axes = np.linalg.qr(np.random.default_rng(1).normal(size=(80, 80)))[0]
    covariance = axes * values @ axes.T
    found, vectors = leading_pairs(lambda columns: covariance @ columns, 80, 4)
    assert np.abs(found - values[:4]).max() < 1e-12
    assert np.linalg.norm(covariance @ vectors - found * vectors, axis=0).max() < 1e-12


@pytest.mark.parametrize("size", [2, 32])
def test_whitening_equals_full_decomposition(spark, size):
    rng = np.random.default_rng(size)
    vectors = [*rng.normal(size=(200, size)) * np.linspace(1, 2, size), *[[0.5] * size] * 40]
    result = whiten(table(spark, [*vectors, None, [float("nan")] * size])).collect()
    x = np.floor(256 * np.array(vectors)).astype(int)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - fit.mean(axis=0)) @ axes / np.sqrt(values)
    assert len(result) == len(vectors) * min(size, 4)
    for component in range(1, min(size, 4) + 1):
        rows = sorted((row for row in result if row.component == component), key=lambda row: row.vec_id)
        found, wanted = np.array([row.whitened for row in rows]), expected[:, -component]
        assert min(np.abs(found - wanted).max(), np.abs(found + wanted).max()) < 1e-9
        assert {row.n for row in rows} == {len(fit)} and rows[0].identity_error < 1e-12
        assert rows[0].explained == pytest.approx(values[-component] / values.sum(), rel=1e-12)
        assert [row.deviation for row in rows] == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_whitening_without_variance(spark):
    rows = whiten(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert len(rows) == 6 and {(row.n, row.deviation, row.whitened, row.explained, row.identity_error) for row in rows} == {
        (1, 0, None, 0.0, 0.0)}
    line = whiten(table(spark, [[1.0, 2.0], [2.0, 4.0]])).collect()  # varies in one direction
    assert [row.whitened is None for row in sorted(line, key=lambda row: row.component)] == [False, False, True, True]
    assert whiten(table(spark, BAD)).collect() == []

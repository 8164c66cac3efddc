"""Vector near-duplicates and components against brute force. All vectors are made up for the tests."""

import numpy as np
import pytest

from epiframe.llm.components import connected_components
from epiframe.llm.vectors import _placed, near_vectors


def test_components_of_long_paths(spark):
    edges = [(i, i + 1) for i in range(40)] + [(99, 60), (60, 80), (80, 99), (70, 70)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == dict.fromkeys(range(41), 0) | {60: 60, 80: 60, 99: 60, 70: 70}


@pytest.mark.parametrize("reach, cell_rows", [(1.0, 20), (0.6, 1000)])
def test_links_equal_brute_force(spark, reach, cell_rows):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    near = base[rng.integers(0, 60, 200)] + rng.normal(size=(200, 16)) * 0.12
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate([*base, *near, *near[:20]])]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, rows[0][1], None),
             (905, [1.0, 2.0], 1), (906, [2.0, 4.0], 1), (907, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {row.vec_id: row for row in near_vectors(table, reach=reach, cell_rows=cell_rows, block_rows=50).collect()}
    assert len(found) == len(rows)
    good = [row for row in rows if row[0] < 900 or row[0] in (905, 906)]
    links = {i: {j for j, w, m in good if m == k and len(v) == len(w) and i != j and
                 np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98} for i, v, k in good}
    for i, row in found.items():
        group, todo = {i}, [i]
        while todo:
            new = links.get(todo.pop(), set()) - group
            group |= new
            todo += new
        assert (row.n_links, row.component_id, row.kept) == (len(links.get(i, ())), min(group), min(group) == i)


def test_default_search_misses_no_link_across_borders(spark):
    rng = np.random.default_rng(7)
    vectors = np.pad(rng.normal(size=(3000, 3)), ((0, 0), (0, 13)))  # three directions of sixteen vary
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (units @ units.T >= 0.98).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = {row.vec_id: row.n_links for row in near_vectors(table, cell_rows=50).collect()}
    assert found == dict(enumerate(expected.tolist()))


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_a_large_label_gets_cells_for_its_own_size(spark):
    rng = np.random.default_rng(5)
    rows = [("hot" if i < 4000 else f"l{i % 300}", 16, v.tolist(), i, 1) for i, v in enumerate(rng.normal(size=(5000, 16)))]
    classes = spark.createDataFrame(rows, "label string, dim int, vector array<double>, id long, copies long")
    sizes = {(row.label, row.cell): row["count"] for row in _placed(classes, 1.0, 0.98, 250, 2000).where("home").groupBy(
        "label", "cell").count().collect()}
    hot = [n for (label, _), n in sizes.items() if label == "hot"]
    assert sum(hot) == 4000 and len(hot) == 16 and max(hot) < 3 * 250 and len(sizes) == 16 + 300

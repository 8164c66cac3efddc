"""Connected components of a graph that only exists as a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.storage import stored


def _flat(parents: DataFrame) -> DataFrame:
    """Point every node of (node, parent) at its root, halving the paths in each pass."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above")).where("parent != above")
        jumped = stored(parents.join(above, "parent", "left").select(
            "node", F.coalesce("above", "parent").alias("parent"), F.col("above").isNotNull().alias("moved")), "roots")
        parents = jumped.select("node", "parent")
        if jumped.where("moved").isEmpty():
            return parents


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is the smallest node reachable.

    Each round hooks every node to its smallest neighbour, flattens the trees
    that arise and replaces them by their roots, which at least halves the
    nodes that still have edges. Self-links, repeated and reversed edges are
    allowed.
    """
    rounds = []
    edges = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    while True:
        both = edges.select(F.col("a").alias("node"), F.least("a", "b").alias("parent")).union(
            edges.select(F.col("b"), F.least("a", "b")))
        roots = _flat(stored(both.groupBy("node").agg(F.min("parent").alias("parent")), "hooks"))
        rounds.append(roots)
        for end in ("a", "b"):
            edges = edges.join(roots.select(F.col("node").alias(end), F.col("parent").alias(f"root_{end}")), end)
        edges = stored(edges.select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
                       .where("a != b").distinct(), "edges")
        if edges.isEmpty():
            break
    found = rounds.pop().withColumnRenamed("parent", "component")
    while rounds:
        later = found.withColumnRenamed("node", "parent")
        found = stored(rounds.pop().join(later, "parent", "left").select(
            "node", F.coalesce("component", "parent").alias("component")), "components")
    return found

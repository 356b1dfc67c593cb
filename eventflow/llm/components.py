"""Connected components of a large graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm import documents


def _smallest(edges: DataFrame) -> DataFrame:
    """Each node with the smallest of its neighbours."""
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_smallest(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them; edges lead from larger to smaller."""
    tied = edges.join(_smallest(edges), "a")
    return (tied.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(tied.select("a", F.col("least").alias("b"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``), the component named by its smallest node.

    A round takes a constant number of shuffles, and rounds grow with the
    logarithm of the nodes, however long or dense the components are. Links of
    a node to itself and null ends are left out.
    """
    def state(edges: DataFrame) -> tuple:
        row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.pmod(F.hash("a", "b"), F.lit(1 << 20))))
        return tuple(row.first())

    edges = documents.stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                             .distinct(), "links")
    before = None
    while (now := state(edges)) != before:
        before = now
        edges = documents.stored(_small_star(_large_star(edges)), "links")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component")).distinct()

"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm import corpus


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (a, b) but the least of each component.

    ``component`` is the least node that can be reached.  Each round hangs all
    neighbours of a node under the least of them, first the larger ones, then the
    smaller ones, until every component is a star; the number of rounds grows with
    the logarithm of its size.
    """
    edges = corpus.written(_downward(edges), "edges")
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = _downward(large)
        hung = _hang(large)
        small = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            hung.select("a", F.col("least").alias("b")))
        edges = corpus.written(_downward(small), "edges")
        before, state = state, _state(edges)
        if before == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger to the smaller node."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _hang(edges: DataFrame) -> DataFrame:
    """``edges`` with the least node among ``a`` and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").withColumn("least", F.least("a", "least"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

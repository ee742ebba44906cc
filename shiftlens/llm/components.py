"""Connected components of a graph given as a table of links, without gathering the graph anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.written import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: ``a``, ``b`` in, ``node``, ``root`` out.

    Links have no direction and may repeat; a null end or a link of a node to itself says nothing.
    Every round hangs each node's neighbours on the smallest of them, first the larger neighbours,
    then the smaller ones. All trees are flat after a number of rounds that grows with the logarithm
    of the longest chain. A node with very many links is only ever a key of a partial minimum and
    of a join, both of which spread over tasks.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links, state = written(links, "links"), None
    while state != (state := _state(links)):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _hung_on_smallest(both).where("neighbour > node").select(F.col("neighbour").alias("a"), F.col("top").alias("b"))
        smaller = _hung_on_smallest(larger.distinct())
        links = smaller.select(F.col("neighbour").alias("a"), F.col("top").alias("b")).where("a != b")
        links = links.union(smaller.select("node", "top")).distinct()
        links = written(links, "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())


def _hung_on_smallest(links: DataFrame) -> DataFrame:
    """Each link of ``a`` to ``b`` with the smallest among ``a`` and everything that ``a`` links to."""
    tops = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("top")).select("node", F.least("node", "top").alias("top"))
    return links.withColumnsRenamed({"a": "node", "b": "neighbour"}).join(tops, "node")


def _state(links: DataFrame) -> tuple:
    """Changes whenever the set of links does."""
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())

"""Connected components of a graph, as rounds of DataFrame joins.

The algorithm alternates the large-star and small-star operations of Kiveris
et al., "Connected Components in MapReduce and Beyond" (SoCC 2014): every
round links each node to the smallest node it knows of, and the graph
converges to one star per component, centred on the component's smallest
node, in O(log^2 n) rounds.  Each round is an aggregate and a join on node
ids; the joins let adaptive execution split a hub's edges over several tasks
(see ``operators.joins``).  The edge table is checkpointed between rounds to
keep lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import ensure_checkpoint_dir
from .joins import join_per_key


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of ``u`` to the smallest node around ``u``."""
    sym = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = sym.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    joined = join_per_key(sym, smallest, ["u"]).filter(F.col("v") > F.col("u"))
    return joined.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link ``u`` and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    joined = join_per_key(edges, smallest, ["u"])
    neighbours = joined.filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return neighbours.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has one centre at most, and no centre has one itself."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("centre")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("centre"))
    )
    unsettled = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("centre").alias("centre")).filter(
        (F.col("out") > 1) | ((F.col("out") > 0) & (F.col("centre") > 0))
    )
    return unsettled.isEmpty()


def component_leaders(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that has an edge to another one.

    ``edges`` has ``a`` and ``b`` (undirected; self-loops and repeats allowed).
    The component is its smallest node, which is itself left out.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
        .checkpoint(eager=True)
    )
    while not _is_star_forest(current):
        current = _small_star(_large_star(current)).checkpoint(eager=True)
    return current.select(F.col("u").alias("node"), F.col("v").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: each node with the smallest node of its component.

    ``nodes`` has a ``node`` column; ``edges`` has ``a`` and ``b`` (undirected,
    self-loops and repeats allowed).  Nodes without edges are their own
    component.
    """
    return nodes.select("node").distinct().join(component_leaders(edges), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )

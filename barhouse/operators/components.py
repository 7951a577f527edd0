"""Connected components by alternating star contractions.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from barhouse.operators.joins import join_lookup
from barhouse.sources.storage import materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` in the (`a`, `b`) edge list to `root`, the smallest node in its component.

    Roots and isolated nodes are omitted from the result.
    """
    edges = input_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    while True:
        edges = materialize(
            edges.where(col("node") != col("root")).distinct(), "components"
        )
        if _has_converged(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges), "components"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour.

    Most edges of a giant component end at one node, so the join has to handle key skew.
    """
    edges_via = edges.withColumnRenamed("root", "via")
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("least")
    )
    min_neighbours = materialize(
        min_neighbours.join(edges_via.select("via").distinct(), "via"), "components"
    )
    joined = join_lookup(
        edges_via, min_neighbours, ["via"], spread_by="node", how="left"
    )
    return joined.select("node", coalesce("least", "via").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return edges.join(min_neighbours, "node").select(
        node.alias("node"), col("least").alias("root")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has a single root and no root has a root of its own."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "node"))
    node_stats = endpoints.groupBy("node").agg(
        count("*").alias("n_edges"), F.min("side").alias("side")
    )
    return node_stats.where((col("side") == 0) & (col("n_edges") > 1)).isEmpty()

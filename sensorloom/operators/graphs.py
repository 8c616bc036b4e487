"""Connected components."""

from __future__ import annotations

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

from sensorloom.operators.joins import join_summary
from sensorloom.sources.scratch import spool


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with the minimum node ID in its `component`.

    `edge_list` has two columns, the endpoints of an undirected edge. This is the alternating
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the number
    of iterations grows logarithmically with path length. A node's neighbours are only aggregated
    and joined, never collected, so high-degree nodes are safe.
    """
    edges = spool(_orient_edges(edge_list.toDF("node", "other")))
    while not _is_star_forest(edges):
        edges = spool(_small_star(_large_star(edges)))
    roots = edges.select("other", "other").distinct()
    return edges.union(roots).toDF("node", "component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from its larger to its smaller endpoint, dropping self-loops and duplicates."""
    endpoint_cols = ("node", "other")
    oriented = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("other")
    )
    return oriented.filter(col("node") != col("other")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "other")
    return join_summary(edges, min_neighbours, ["other"], "left").select(
        "node", coalesce("least", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    with_min_neighbour = join_summary(edges, _min_neighbours(edges), ["node"])
    return with_min_neighbour.select(
        source_node.alias("node"), col("least").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has exactly one, and no incoming edges."""
    endpoints = edges.select(posexplode(array("other", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.sum("points").alias("points"), count("*").alias("links")
    )
    return degrees.filter((col("points") > 0) & (col("links") > 1)).isEmpty()
